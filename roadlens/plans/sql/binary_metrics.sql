-- Accuracy, precision, recall, F1 and MCC at threshold 0.5.
WITH scored AS (
    SELECT model, fold, split, sample_id, y_true, score FROM predictions
    WHERE score IS NOT NULL AND NOT isnan(score)
),
counts AS (
    SELECT model, fold, split,
           count(*) FILTER (WHERE y_true = 1 AND score >= 0.5) AS tp,
           count(*) FILTER (WHERE y_true <> 1 AND score >= 0.5) AS fp,
           count(*) FILTER (WHERE y_true <> 1 AND score < 0.5) AS tn,
           count(*) FILTER (WHERE y_true = 1 AND score < 0.5) AS fn,
           count(*) AS n
    FROM scored GROUP BY model, fold, split
),
metrics AS (
    SELECT *,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END AS precision,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END AS recall,
           CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n::DOUBLE END AS accuracy,
           CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0.0
                ELSE (tp::DOUBLE * tn - fp::DOUBLE * fn) / sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
    FROM counts
),
scored_metrics AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM metrics
)
SELECT model, fold, split, n, accuracy, precision, recall, f1, mcc FROM scored_metrics
