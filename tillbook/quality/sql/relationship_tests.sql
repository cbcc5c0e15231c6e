WITH links AS (
    SELECT
        unnest(['fact_sales', 'fact_return', 'fact_shrink_event', 'fact_inventory_snapshot'])
            AS table_name,
        'date_id' AS column_name, 'dim_calendar' AS parent_table
    UNION ALL
    SELECT table_name, unnest(['store_id', 'product_id']), unnest(['dim_store', 'dim_product'])
    FROM primary_keys WHERE table_name LIKE 'fact%'
    UNION ALL SELECT unnest(['fact_purchase_order', 'fact_shipment']), 'supplier_id', 'dim_supplier'
    UNION ALL SELECT 'fact_return', 'sales_id', 'fact_sales'
    UNION ALL SELECT 'fact_shipment', 'purchase_order_id', 'fact_purchase_order'
),
ids AS (SELECT * FROM staged_cells WHERE column_name IN (SELECT column_name FROM links)),
orphans AS (
    SELECT * FROM links JOIN ids USING (table_name, column_name)
    ANTI JOIN (SELECT table_name AS parent_table, column_name, value FROM ids)
        USING (parent_table, column_name, value)
)
SELECT
    table_name, column_name, parent_table, count(value) AS orphan_rows,
    count(DISTINCT value) AS orphan_values, orphan_rows = 0 AS passed
FROM links LEFT JOIN orphans USING (table_name, column_name, parent_table)
GROUP BY table_name, column_name, parent_table
