SELECT
    date_id, store_id, count(*) AS sales_lines,
    coalesce(sum(quantity_sold), 0)::BIGINT AS units_sold,
    coalesce(sum(net_sales_revenue), 0)::DECIMAL(22, 2) AS net_sales_revenue,
    coalesce(sum(gross_margin), 0)::DECIMAL(22, 2) AS gross_margin
FROM landed_sale_lines
GROUP BY date_id, store_id
