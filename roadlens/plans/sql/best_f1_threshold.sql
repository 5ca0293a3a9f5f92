-- The score threshold with the largest F1 = 2PR / (P + R + 1e-8), lowest on a tie.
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
           sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER w - pos AS pos_above,
           sum(pos) OVER (PARTITION BY model, fold, split) AS total_pos
    FROM per_score
    WINDOW w AS (PARTITION BY model, fold, split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cand AS (
    SELECT *, tp / (tp + fp)::DOUBLE AS p, tp / total_pos::DOUBLE AS r FROM cum
    WHERE total_pos > 0 AND pos_above < total_pos
),
best AS (
    SELECT model, fold, split, score AS threshold, 2 * (p * r) / (p + r + 1e-8) AS f1 FROM cand
    QUALIFY row_number() OVER (PARTITION BY model, fold, split ORDER BY 2 * (p * r) / (p + r + 1e-8) DESC, score ASC) = 1
)
SELECT g.model, g.fold, g.split, b.threshold, b.f1
FROM (SELECT DISTINCT model, fold, split FROM scored) g LEFT JOIN best b USING (model, fold, split)
