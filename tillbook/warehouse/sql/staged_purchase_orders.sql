SELECT
    *,
    date_diff('day', order_date, expected_delivery_date)::INT AS expected_lead_time_days,
    (unit_cost::DECIMAL(22, 2) * ordered_units)::DECIMAL(22, 2) AS ordered_cost
FROM fact_purchase_order
