WITH leaders AS (
    SELECT
        product_id, supplier_id, average_lead_time_days, sum(ordered_units)::BIGINT AS units,
        units / sum(units) OVER product AS unit_share, count(*) OVER product AS suppliers
    FROM fact_purchase_order JOIN dim_supplier USING (supplier_id)
    WHERE ordered_units > 0 AND order_status IS DISTINCT FROM 'Cancelled'
    GROUP BY product_id, supplier_id, average_lead_time_days
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY units DESC, supplier_id) = 1
)
SELECT
    product_id, supplier_id, average_lead_time_days, units AS ordered_units, unit_share,
    coalesce(suppliers, 0) AS supplier_count
FROM dim_product LEFT JOIN leaders USING (product_id)
