-- Exact ROC AUC: share of (positive, negative) pairs ordered correctly, ties half.
WITH scored AS (
    SELECT model, fold, split, sample_id, y_true, score FROM predictions
    WHERE score IS NOT NULL AND NOT isnan(score)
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
SELECT model, fold, split, positives, negatives, roc_auc FROM auc
