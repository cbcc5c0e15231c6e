SELECT
    fiscal_year, sum(total_transactions)::BIGINT AS sum_of_quarterly_transactions,
    sum(units_sold)::BIGINT AS units_sold,
    sum(COLUMNS(['net_sales_revenue', 'gross_margin']))::DECIMAL(22, 2),
    sum(gross_margin)::DOUBLE / nullif(sum(net_sales_revenue), 0) AS gross_margin_rate,
    sum(COLUMNS(['refund_amount', 'shrink_value']))::DECIMAL(22, 2),
    sum(COLUMNS(['markdown_loss', 'margin_at_risk']))::DECIMAL(22, 2)
FROM mart_executive_kpis
GROUP BY fiscal_year
