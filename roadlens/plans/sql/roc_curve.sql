-- ROC points: (0, 0), then each distinct score descending, collinear inner points dropped.
WITH scored AS (
    SELECT model, fold, split, sample_id, y_true, score FROM predictions
    WHERE score IS NOT NULL AND NOT isnan(score)
),
per_score AS (
    SELECT model, fold, split, score,
           count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true <> 1) AS neg
    FROM scored GROUP BY model, fold, split, score
),
cum AS (
    SELECT *,
           sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           row_number() OVER w AS i,
           lead(pos) OVER w AS next_pos, lead(neg) OVER w AS next_neg,
           sum(pos) OVER g AS positives, sum(neg) OVER g AS negatives
    FROM per_score
    WINDOW w AS (PARTITION BY model, fold, split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           g AS (PARTITION BY model, fold, split)
),
kept AS (
    SELECT * FROM cum WHERE i = 1 OR next_pos IS NULL OR next_pos <> pos OR next_neg <> neg
),
points AS (
    SELECT model, fold, split, CAST(row_number() OVER (PARTITION BY model, fold, split ORDER BY score DESC) AS INTEGER) AS point,
           score AS threshold, fp, tp, positives, negatives FROM kept
    UNION ALL
    SELECT DISTINCT model, fold, split, 0, NULL, 0, 0, positives, negatives FROM cum
)
SELECT model, fold, split, point, threshold,
       CASE WHEN negatives > 0 THEN fp / negatives::DOUBLE END AS fpr,
       CASE WHEN positives > 0 THEN tp / positives::DOUBLE END AS tpr
FROM points
