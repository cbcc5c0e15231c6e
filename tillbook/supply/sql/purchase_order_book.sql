WITH arrived AS (
    SELECT purchase_order_id, product_id, sum(delivered_units) AS units
    FROM fact_shipment
    WHERE delivered_units > 0
    GROUP BY ALL
),
queued AS (
    SELECT
        *,
        greatest(ordered_units, 0) AS wanted,
        sum(wanted) OVER (PARTITION BY purchase_order_id, product_id ORDER BY po_line_id) - wanted
            AS ahead
    FROM staged_purchase_orders
)
SELECT
    po_line_id, purchase_order_id, supplier_id, product_id, order_status, ordered_units,
    expected_lead_time_days, ordered_cost,
    least(wanted, greatest(coalesce(units, 0) - ahead, 0))::BIGINT AS received_units,
    wanted - received_units AS outstanding_units
FROM queued LEFT JOIN arrived USING (purchase_order_id, product_id)
