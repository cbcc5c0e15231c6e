WITH dated AS (
    SELECT *, greatest(delivered_date - expected_delivery_date, 0) AS derived
    FROM fact_shipment
    WHERE delivered_date IS NOT NULL AND expected_delivery_date IS NOT NULL
)
SELECT
    supplier_id, delay_risk_level,
    CASE
        WHEN reliability_score < 80 THEN 'High'
        WHEN reliability_score < 90 THEN 'Medium'
        WHEN reliability_score >= 90 THEN 'Low'
    END AS level_from_score,
    coalesce(delay_risk_level = level_from_score, false) AS level_agrees,
    count(derived) AS shipments,
    count(derived) FILTER (derived > 0) AS late_shipments,
    avg(derived) AS avg_derived_delay_days,
    count(derived) FILTER (delay_days IS DISTINCT FROM derived) AS wrong_delay_days,
    count(derived) FILTER (delayed_flag IS DISTINCT FROM (derived > 0)) AS wrong_flags
FROM dim_supplier LEFT JOIN dated USING (supplier_id)
GROUP BY supplier_id, delay_risk_level, reliability_score
