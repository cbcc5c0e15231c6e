WITH models (model, key, required) AS (
    VALUES
        ('sales_enriched', 'sales_id',
            ['date_id', 'fiscal_year', 'category', 'net_sales_revenue', 'gross_margin']),
        ('returns_enriched', 'return_id',
            ['date_id', 'fiscal_year', 'sales_id', 'refund_amount', 'returned_units']),
        ('shrink_enriched', 'shrink_event_id',
            ['date_id', 'fiscal_year', 'shrink_units', 'estimated_shrink_value', 'shrink_reason']),
        ('inventory_enriched', 'inventory_snapshot_id', [
            'date_id', 'fiscal_year', 'ending_inventory_units', 'inventory_value', 'stockout_flag',
            'overstock_flag']),
        ('fulfillment_enriched', 'shipment_id', [
            'purchase_order_id', 'supplier_id', 'delayed_flag', 'delay_days', 'fulfillment_status'])
),
tests AS (
    SELECT model, key AS column_name, 'unique' AS test FROM models
    UNION ALL
    SELECT model, unnest([key, 'store_id', 'product_id'] || required), 'not_null' FROM models
)
SELECT
    model, column_name, test,
    if(test = 'unique', count(value) FILTER (copies > 1),
        coalesce(sum(copies) FILTER (value IS NULL), 0))::BIGINT AS failures,
    failures = 0 AS passed
FROM tests
LEFT JOIN (SELECT *, count(*) AS copies FROM enriched_cells GROUP BY ALL) USING (model, column_name)
GROUP BY model, column_name, test
