WITH years AS (
    SELECT
        fiscal_year, category, sum(units_sold)::BIGINT AS units_sold,
        sum(COLUMNS([
            'net_sales_revenue', 'refund_amount', 'shrink_value', 'return_shrink_leakage_value'
        ]))::DECIMAL(22, 2)
    FROM mart_return_shrink_leakage
    GROUP BY fiscal_year, category
)
SELECT
    *,
    return_shrink_leakage_value::DOUBLE / nullif(net_sales_revenue, 0) AS leakage_rate,
    if(leakage_rate IS NULL, NULL,
        rank() OVER (PARTITION BY fiscal_year ORDER BY leakage_rate DESC NULLS LAST))::INT
        AS leakage_rank
FROM years
