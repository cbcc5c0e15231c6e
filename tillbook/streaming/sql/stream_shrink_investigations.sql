SELECT
    shrink_event_id, date_id, store_id, product_id, estimated_shrink_value,
    CASE
        WHEN shrink_reason = 'Organized Retail Crime' THEN 'organized_crime'
        WHEN estimated_shrink_value >= 250 THEN 'high_value'
        WHEN shrink_units >= 5 THEN 'many_units'
        WHEN store_risk_profile = 'High' AND estimated_shrink_value >= 100 THEN 'high_risk_store'
    END AS rule,
    NOT coalesce(investigation_flag, false) AS missed_by_staff
FROM shrink_enriched
WHERE rule IS NOT NULL
