WITH due AS (
    SELECT
        *, quantity_sold::DECIMAL(20, 0) AS n,
        round(unit_price::DECIMAL(22, 2) * (1 - discount_pct), 2)::DECIMAL(16, 2) AS price
    FROM fact_sales
),
compared AS (
    SELECT
        sales_id,
        unnest(['final_sale_price', 'gross_revenue', 'net_sales_revenue', 'gross_margin'])
            AS column_name,
        unnest([final_sale_price, gross_revenue, net_sales_revenue, gross_margin]) AS stored_value,
        unnest([price, n * unit_price, n * price, n * price - n * unit_cost])::DECIMAL(22, 2)
            AS expected_value
    FROM due
)
SELECT *, (stored_value - expected_value)::DECIMAL(22, 2) AS difference
FROM compared
WHERE expected_value IS NOT NULL AND stored_value IS DISTINCT FROM expected_value
