WITH coded (table_name, column_name, allowed) AS (
    VALUES
        ('dim_calendar', 'fiscal_year', ['2023', '2024', '2025']),
        ('dim_calendar', 'fiscal_quarter', ['1', '2', '3', '4']),
        ('dim_store', 'risk_profile', ['Low', 'Medium', 'High']),
        ('dim_product', 'return_risk_level', ['Low', 'Medium', 'High']),
        ('dim_product', 'shrink_risk_level', ['Low', 'Medium', 'High']),
        ('dim_supplier', 'delay_risk_level', ['Low', 'Medium', 'High']),
        ('dim_product', 'category', [
            'Apparel & Accessories', 'Beauty', 'Household Essentials', 'Food & Beverage',
            'Home Furnishings & Decor', 'Hardlines']),
        ('fact_sales', 'channel', ['Store', 'Online', 'Drive Up', 'Same-Day Delivery']),
        ('fact_purchase_order', 'order_status', ['Delivered', 'Cancelled', 'Open'])
)
SELECT
    table_name, column_name,
    count(value) FILTER (NOT list_contains(allowed, value)) AS failing_rows,
    count(DISTINCT value) FILTER (NOT list_contains(allowed, value)) AS failing_values,
    failing_rows = 0 AS passed
FROM coded LEFT JOIN staged_cells USING (table_name, column_name)
GROUP BY table_name, column_name
