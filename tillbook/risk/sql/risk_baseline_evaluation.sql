-- Every threshold is tried on every case, and every positive compared with every negative.
WITH test AS (
    SELECT margin_risk_rate AS score, high_margin_risk_next_year = 1 AS positive
    FROM risk_features
    WHERE fiscal_year = 2024 AND high_margin_risk_next_year IS NOT NULL
),
candidates AS (
    SELECT
        count(*) AS test_rows, cut AS decision_threshold,
        count(*) FILTER (score < cut AND NOT positive) AS tn,
        count(*) FILTER (score >= cut AND NOT positive) AS fp,
        count(*) FILTER (score < cut AND positive) AS fn,
        count(*) FILTER (score >= cut AND positive) AS tp,
        (tp + tn) / test_rows AS accuracy, tp / (tp + fp) AS precision,
        if(tp = 0, 0, tp / (tp + fn)) AS recall, 2 * tp / (2 * tp + fp + fn) AS f1
    FROM test, (SELECT DISTINCT score AS cut FROM test)
    GROUP BY cut
)
SELECT
    *,
    (
        SELECT coalesce(avg((sign(p.score - n.score) + 1) / 2), 0)
        FROM test AS p, test AS n
        WHERE p.positive AND NOT n.positive
    ) AS roc_auc
FROM candidates
ORDER BY
    if(precision >= 0.55, [1, recall, f1, precision], [0, f1, recall, precision]) DESC,
    decision_threshold
LIMIT 1
