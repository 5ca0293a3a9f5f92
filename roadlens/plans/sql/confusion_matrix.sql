-- Rows per (true, predicted) class at threshold 0.5, empty cells included.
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
)
SELECT model, fold, split, 0 AS y_true, 0 AS y_pred, tn AS n FROM counts
UNION ALL SELECT model, fold, split, 0, 1, fp FROM counts
UNION ALL SELECT model, fold, split, 1, 0, fn FROM counts
UNION ALL SELECT model, fold, split, 1, 1, tp FROM counts
