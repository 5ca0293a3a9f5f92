-- Class balance, threshold-0.5 metrics and ROC AUC per model, fold and split.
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
),
per_score AS (
    SELECT model, fold, split, score,
           count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true <> 1) AS neg
    FROM scored GROUP BY model, fold, split, score
),
ranked AS (
    SELECT *, coalesce(sum(pos) OVER (PARTITION BY model, fold, split ORDER BY score DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above
    FROM per_score
),
auc AS (
    SELECT model, fold, split, sum(pos) AS positives, sum(neg) AS negatives,
           CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                THEN sum(neg * (pos_above + pos / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS roc_auc
    FROM ranked GROUP BY model, fold, split
)
SELECT m.model, m.fold, m.split, m.tn + m.fp AS negatives, m.tp + m.fn AS positives, m.n AS total,
       CASE WHEN m.n = 0 THEN 0.0 ELSE (m.tp + m.fn) / m.n::DOUBLE END AS positive_ratio,
       m.precision, m.recall, m.f1, a.roc_auc, m.mcc
FROM scored_metrics m JOIN auc a USING (model, fold, split)
