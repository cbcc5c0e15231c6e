SELECT
    *,
    date_diff('day', shipped_date, delivered_date)::INT AS actual_transit_days,
    shipped_units::BIGINT - delivered_units AS short_shipped_units,
    coalesce(short_shipped_units > 0, false) AS short_shipment_flag
FROM fact_shipment
