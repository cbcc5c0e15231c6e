WITH positions AS (
    SELECT
        purchase_order_id, product_id,
        first(fiscal_year ORDER BY po_line_id) AS order_year,
        first(supplier_id ORDER BY po_line_id) AS supplier,
        coalesce(sum(ordered_units), 0) AS ordered
    FROM fact_purchase_order JOIN fiscal_calendar ON calendar_date = order_date
    WHERE order_status = 'Delivered' AND fiscal_year IS NOT NULL
        AND purchase_order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY purchase_order_id, product_id
),
arrived AS (
    SELECT purchase_order_id, product_id, sum(delivered_units) AS delivered
    FROM fact_shipment
    GROUP BY ALL
)
SELECT
    order_year AS fiscal_year, supplier AS supplier_id, category, count(*) AS positions,
    count(*) FILTER (coalesce(delivered, 0) < ordered) AS short_positions,
    sum(ordered)::BIGINT AS ordered_units, coalesce(sum(delivered), 0)::BIGINT AS delivered_units,
    delivered_units / nullif(ordered_units, 0) AS supplier_fill_rate
FROM positions
LEFT JOIN arrived USING (purchase_order_id, product_id)
LEFT JOIN dim_product USING (product_id)
GROUP BY order_year, supplier, category
