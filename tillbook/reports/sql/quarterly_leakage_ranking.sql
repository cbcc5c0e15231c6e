SELECT
    fiscal_year, fiscal_quarter, category, units_sold, net_sales_revenue, refund_amount,
    shrink_value, return_shrink_leakage_value,
    return_shrink_leakage_value::DOUBLE / nullif(net_sales_revenue, 0) AS leakage_rate,
    if(leakage_rate IS NULL, NULL, rank() OVER worst_first)::INT AS leakage_rank
FROM mart_return_shrink_leakage
WINDOW worst_first AS (
    PARTITION BY fiscal_year, fiscal_quarter ORDER BY leakage_rate DESC NULLS LAST
)
