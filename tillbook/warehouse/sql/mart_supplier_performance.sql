SELECT
    fiscal_year, fiscal_quarter, supplier_id, supplier_name, supplier_region, delay_risk_level,
    supplier_reliability_band, reliability_score, category,
    count(*) AS shipment_count, count(DISTINCT store_id) AS stores_served,
    count(DISTINCT product_id) AS products_supplied,
    sum(ordered_units)::BIGINT AS ordered_units, sum(shipped_units)::BIGINT AS shipped_units,
    sum(delivered_units)::BIGINT AS delivered_units,
    sum(short_shipped_units)::BIGINT AS short_shipped_units,
    count(*) FILTER (delayed_flag) AS delayed_shipments,
    count(*) FILTER (short_shipment_flag) AS short_shipments,
    delayed_shipments / shipment_count AS delay_rate,
    short_shipments / shipment_count AS short_shipment_rate,
    avg(delay_days) AS avg_delay_days, max(delay_days) AS max_delay_days,
    avg(actual_lead_time_days) AS avg_actual_lead_time_days,
    if(delay_rate >= 0.25, 'High Delay Concern',
        if(delay_rate >= 0.12, 'Moderate Delay Concern', 'Reliable'))
        AS supplier_performance_status
FROM fiscal_deliveries
GROUP BY
    fiscal_year, fiscal_quarter, supplier_id, supplier_name, supplier_region, delay_risk_level,
    supplier_reliability_band, reliability_score, category
