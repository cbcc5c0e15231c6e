SELECT
    *,
    gross_margin::DOUBLE / nullif(net_sales_revenue, 0) AS gross_margin_rate,
    unit_price - final_sale_price AS markdown_amount_per_unit,
    (markdown_amount_per_unit::DECIMAL(22, 2) * quantity_sold)::DECIMAL(22, 2) AS markdown_loss
FROM fact_sales
