-- Per-class and averaged precision, recall, F1 and support at threshold 0.5.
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
classes AS (
    SELECT *,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END AS p1,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END AS r1,
           CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn)::DOUBLE END AS p0,
           CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp)::DOUBLE END AS r0,
           tp + fn AS s1, tn + fp AS s0
    FROM counts
),
f AS (
    SELECT *,
           CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
           CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0
    FROM classes
)
SELECT model, fold, split, '0' AS row, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, fold, split, '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT model, fold, split, 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n::DOUBLE END, n FROM f
UNION ALL SELECT model, fold, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT model, fold, split, 'weighted avg',
       CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
       CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
       CASE WHEN n = 0 THEN 0.0 ELSE (f1_0 * s0 + f1_1 * s1) / n END, n FROM f
