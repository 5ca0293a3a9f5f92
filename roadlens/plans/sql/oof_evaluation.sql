-- Each model's pooled out-of-fold scores at their own F1-best threshold.
WITH pooled AS (
    SELECT model, y_true, score FROM predictions
    WHERE split = 'val' AND score IS NOT NULL AND NOT isnan(score)
),
per_score AS (
    SELECT model, score, count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true <> 1) AS neg
    FROM pooled GROUP BY model, score
),
cum AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER w - pos AS pos_above,
           sum(pos) OVER (PARTITION BY model) AS total_pos, sum(neg) OVER (PARTITION BY model) AS total_neg
    FROM per_score
    WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
best AS (
    SELECT model, score AS threshold FROM (
        SELECT *, tp / (tp + fp)::DOUBLE AS p, tp / total_pos::DOUBLE AS r FROM cum
        WHERE total_pos > 0 AND pos_above < total_pos
    )
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY 2 * (p * r) / (p + r + 1e-8) DESC, score ASC) = 1
),
auc AS (
    SELECT model,
           CASE WHEN max(total_pos) > 0 AND max(total_neg) > 0
                THEN sum(neg * (pos_above + pos / 2.0)) / (max(total_pos)::DOUBLE * max(total_neg)) END AS roc_auc
    FROM cum GROUP BY model
),
counts AS (
    SELECT p.model, b.threshold,
           count(*) FILTER (WHERE y_true = 1 AND score >= b.threshold) AS tp,
           count(*) FILTER (WHERE y_true <> 1 AND score >= b.threshold) AS fp,
           count(*) FILTER (WHERE y_true <> 1 AND score < b.threshold) AS tn,
           count(*) FILTER (WHERE y_true = 1 AND score < b.threshold) AS fn,
           count(*) AS n
    FROM pooled p JOIN best b USING (model) GROUP BY p.model, b.threshold
),
m AS (
    SELECT *,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END AS precision,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END AS recall
    FROM counts
)
SELECT m.model, m.model || '_OOF' AS name, m.threshold, m.n,
       (m.tp + m.tn) / m.n::DOUBLE AS accuracy, m.precision, m.recall,
       CASE WHEN m.precision + m.recall = 0 THEN 0.0 ELSE 2 * m.precision * m.recall / (m.precision + m.recall) END AS f1,
       CASE WHEN (m.tp + m.fp) * (m.tp + m.fn) * (m.tn + m.fp) * (m.tn + m.fn) = 0 THEN 0.0
            ELSE (m.tp::DOUBLE * m.tn - m.fp::DOUBLE * m.fn) / sqrt((m.tp + m.fp)::DOUBLE * (m.tp + m.fn) * (m.tn + m.fp) * (m.tn + m.fn)) END AS mcc,
       a.roc_auc
FROM m JOIN auc a USING (model)
