WITH levels AS (
    SELECT
        delay_risk_level, count(*) AS supplier_category_quarter_rows,
        sum(COLUMNS(['shipment_count', 'delayed_shipments']))::BIGINT,
        sum(delayed_shipments) / sum(shipment_count) AS weighted_delay_rate,
        avg(avg_delay_days) AS avg_delay_days
    FROM mart_supplier_performance
    GROUP BY delay_risk_level
)
SELECT
    *,
    EXISTS (
        SELECT 1 FROM levels AS a, levels AS b, levels AS c
        WHERE a.delay_risk_level = 'High' AND b.delay_risk_level = 'Medium'
            AND c.delay_risk_level = 'Low'
            AND a.weighted_delay_rate > b.weighted_delay_rate
            AND b.weighted_delay_rate > c.weighted_delay_rate
    ) AS order_holds
FROM levels
