WITH required AS (
    SELECT 'mart_executive_kpis' AS mart, unnest([
        'fiscal_year', 'fiscal_quarter', 'total_transactions', 'units_sold', 'net_sales_revenue',
        'gross_margin', 'gross_margin_rate', 'return_adjusted_revenue', 'shrink_adjusted_margin',
        'margin_at_risk']) AS column_name
    UNION ALL SELECT 'mart_inventory_health', unnest([
        'fiscal_year', 'fiscal_week', 'snapshot_date', 'region', 'store_format', 'category',
        'snapshot_count', 'sold_units', 'ending_inventory_units', 'avg_inventory_value',
        'stockout_rate', 'overstock_rate'])
    UNION ALL SELECT 'mart_return_shrink_leakage', unnest([
        'fiscal_year', 'fiscal_quarter', 'category', 'units_sold', 'net_sales_revenue',
        'gross_margin', 'refund_amount', 'shrink_value', 'return_shrink_leakage_value'])
    UNION ALL SELECT 'mart_fulfillment_reliability', unnest([
        'fiscal_year', 'fiscal_quarter', 'fiscal_week', 'supplier_region', 'delay_risk_level',
        'supplier_reliability_band', 'category', 'shipment_count', 'delay_rate',
        'on_time_delivery_rate', 'avg_delay_days'])
    UNION ALL SELECT 'mart_store_category_profitability', unnest([
        'fiscal_year', 'region', 'store_id', 'store_name', 'store_format', 'category',
        'transactions', 'units_sold', 'net_sales_revenue', 'gross_margin', 'gross_margin_rate',
        'margin_at_risk'])
    UNION ALL SELECT 'mart_supplier_performance', unnest([
        'fiscal_year', 'fiscal_quarter', 'supplier_id', 'supplier_name', 'supplier_region',
        'delay_risk_level', 'supplier_reliability_band', 'category', 'shipment_count', 'delay_rate',
        'short_shipment_rate', 'supplier_performance_status'])
),
coded (column_name, allowed) AS (
    VALUES
        ('fiscal_year', ['2023', '2024', '2025']),
        ('fiscal_quarter', ['1', '2', '3', '4']),
        ('delay_risk_level', ['Low', 'Medium', 'High']),
        ('supplier_performance_status',
            ['High Delay Concern', 'Moderate Delay Concern', 'Reliable'])
),
results AS (
    SELECT mart, column_name, 'not_null' AS test, count(cell.mart) - count(value) AS failures
    FROM required LEFT JOIN mart_cells AS cell USING (mart, column_name)
    GROUP BY required.mart, required.column_name
    UNION ALL
    SELECT
        mart, column_name, 'accepted_values',
        count(DISTINCT value) FILTER (NOT list_contains(allowed, value))
    FROM required JOIN coded USING (column_name) LEFT JOIN mart_cells USING (mart, column_name)
    GROUP BY mart, column_name
)
SELECT *, failures = 0 AS passed FROM results
