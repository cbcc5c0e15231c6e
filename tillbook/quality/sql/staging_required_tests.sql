WITH required AS (
    SELECT * FROM primary_keys
    UNION ALL SELECT 'dim_calendar',
        unnest(['calendar_date', 'fiscal_year', 'fiscal_week', 'fiscal_quarter'])
    UNION ALL SELECT 'dim_store',
        unnest(['region', 'store_format', 'risk_profile', 'fulfillment_enabled'])
    UNION ALL SELECT 'dim_product', unnest([
        'category', 'unit_price', 'unit_cost', 'margin_rate', 'return_risk_level',
        'shrink_risk_level'])
    UNION ALL SELECT 'dim_supplier', unnest([
        'supplier_region', 'average_lead_time_days', 'reliability_score', 'delay_risk_level'])
    UNION ALL SELECT 'dim_promotion',
        unnest(['promotion_type', 'discount_pct', 'start_date', 'end_date', 'discount_band'])
    UNION ALL SELECT 'fact_sales', unnest([
        'date_id', 'store_id', 'product_id', 'transaction_id', 'channel', 'quantity_sold',
        'net_sales_revenue', 'gross_margin'])
    UNION ALL SELECT 'fact_return', unnest([
        'date_id', 'store_id', 'product_id', 'sales_id', 'returned_units', 'refund_amount',
        'return_condition'])
    UNION ALL SELECT 'fact_shrink_event', unnest([
        'date_id', 'store_id', 'product_id', 'shrink_reason', 'shrink_units',
        'estimated_shrink_value'])
    UNION ALL SELECT 'fact_purchase_order', unnest([
        'purchase_order_id', 'supplier_id', 'store_id', 'product_id', 'order_status',
        'ordered_units', 'ordered_cost'])
    UNION ALL SELECT 'fact_shipment', unnest([
        'purchase_order_id', 'supplier_id', 'store_id', 'product_id', 'shipped_units',
        'delivered_units', 'delayed_flag', 'delay_days'])
    UNION ALL SELECT 'fact_inventory_snapshot', unnest([
        'date_id', 'store_id', 'product_id', 'beginning_inventory_units', 'ending_inventory_units',
        'received_units', 'sold_units', 'returned_units', 'shrink_units', 'stockout_flag',
        'overstock_flag', 'inventory_value'])
)
SELECT
    table_name, column_name, count(cell.table_name) AS row_count,
    row_count - count(value) AS failures, failures = 0 AS passed
FROM required LEFT JOIN staged_cells AS cell USING (table_name, column_name)
GROUP BY required.table_name, required.column_name
