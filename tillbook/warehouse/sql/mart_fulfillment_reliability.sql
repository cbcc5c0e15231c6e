SELECT
    fiscal_year, fiscal_quarter, fiscal_week, supplier_region, delay_risk_level,
    supplier_reliability_band, category,
    count(*) AS shipment_count, count(DISTINCT supplier_id) AS supplier_count,
    sum(ordered_units)::BIGINT AS ordered_units, sum(shipped_units)::BIGINT AS shipped_units,
    sum(delivered_units)::BIGINT AS delivered_units,
    sum(short_shipped_units)::BIGINT AS short_shipped_units,
    count(*) FILTER (delayed_flag) AS delayed_shipments,
    count(*) FILTER (short_shipment_flag) AS short_shipments,
    delayed_shipments / shipment_count AS delay_rate, 1 - delay_rate AS on_time_delivery_rate,
    short_shipments / shipment_count AS short_shipment_rate,
    avg(delay_days) AS avg_delay_days, max(delay_days) AS max_delay_days,
    avg(actual_lead_time_days) AS avg_actual_lead_time_days,
    avg(actual_transit_days) AS avg_actual_transit_days
FROM fiscal_deliveries
GROUP BY
    fiscal_year, fiscal_quarter, fiscal_week, supplier_region, delay_risk_level,
    supplier_reliability_band, category
