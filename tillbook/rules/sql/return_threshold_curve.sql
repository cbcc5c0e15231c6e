WITH lines AS (
    SELECT
        round(refund, 4)::DECIMAL(18, 4) AS threshold,
        returned.sales_id IS NOT NULL AS positive
    FROM exact_return_scores
    LEFT JOIN (SELECT DISTINCT sales_id FROM fact_return) AS returned USING (sales_id)
    WHERE refund IS NOT NULL
),
scores AS (
    SELECT threshold, count(*) AS n, sum(positive::INT) AS hits FROM lines GROUP BY threshold
),
counted AS (
    SELECT
        threshold,
        (sum(n) OVER (ORDER BY threshold DESC))::BIGINT AS flagged,
        (sum(hits) OVER (ORDER BY threshold DESC))::BIGINT AS true_positives,
        sum(hits) OVER () AS positives, sum(n - hits) OVER () AS negatives
    FROM scores
)
SELECT
    threshold, flagged, true_positives, true_positives / flagged AS precision,
    if(positives = 0, 0, true_positives / positives) AS recall,
    if(negatives = 0, 0, (flagged - true_positives) / negatives) AS false_positive_rate,
    if(true_positives = 0, 0, 2 * precision * recall / (precision + recall)) AS f1
FROM counted
