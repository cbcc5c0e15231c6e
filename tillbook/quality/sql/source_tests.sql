WITH required AS (
    SELECT * FROM primary_keys
    UNION ALL SELECT 'fact_sales', unnest(['date_id', 'store_id', 'product_id'])
    UNION ALL SELECT 'fact_inventory_snapshot', unnest(['date_id', 'store_id', 'product_id'])
    UNION ALL SELECT 'fact_return', 'sales_id'
    UNION ALL SELECT unnest(['fact_purchase_order', 'fact_shipment']), 'purchase_order_id'
)
SELECT
    table_name, column_name, 'not_null' AS test,
    count(cell.table_name) - count(value) AS failures, failures = 0 AS passed
FROM required LEFT JOIN staged_cells AS cell USING (table_name, column_name)
GROUP BY required.table_name, required.column_name
UNION ALL
SELECT table_name, column_name, 'unique', failures, passed FROM staging_key_tests
