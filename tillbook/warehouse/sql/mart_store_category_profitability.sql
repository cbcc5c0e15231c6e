SELECT
    fiscal_year, region, store_id, store_name, store_format, category,
    count(DISTINCT transaction_id) AS transactions,
    sum(quantity_sold)::BIGINT AS units_sold,
    sum(gross) AS gross_revenue, sum(net) AS net_sales_revenue, sum(margin) AS gross_margin,
    gross_margin::DOUBLE / nullif(net_sales_revenue, 0) AS gross_margin_rate,
    sum(markdown) AS markdown_loss,
    coalesce(sum(units_back), 0)::BIGINT AS returned_units,
    coalesce(sum(refund), 0) AS refund_amount,
    coalesce(sum(units_lost), 0)::BIGINT AS shrink_units,
    coalesce(sum(loss), 0) AS shrink_value,
    net_sales_revenue - refund_amount AS return_adjusted_revenue,
    gross_margin - shrink_value AS shrink_adjusted_margin,
    coalesce(markdown_loss, 0) + refund_amount + shrink_value AS margin_at_risk
FROM margin_events
LEFT JOIN dim_store USING (store_id)
WHERE kind = 'sale' OR (fiscal_year IS NOT NULL AND store_id IS NOT NULL AND category IS NOT NULL)
GROUP BY fiscal_year, region, store_id, store_name, store_format, category
HAVING bool_or(kind = 'sale')
