SELECT
    fiscal_year, fiscal_quarter, category,
    sum(quantity_sold)::BIGINT AS units_sold,
    sum(net) AS net_sales_revenue, sum(margin) AS gross_margin,
    count(*) FILTER (kind = 'return') AS return_lines,
    coalesce(sum(units_back), 0)::BIGINT AS returned_units,
    coalesce(sum(refund), 0) AS refund_amount,
    coalesce(sum(refund) FILTER (return_loss_flag), 0) AS damaged_unsellable_refund_amount,
    returned_units / nullif(units_sold, 0) AS unit_return_rate,
    net_sales_revenue - refund_amount AS return_adjusted_revenue,
    count(*) FILTER (kind = 'loss') AS shrink_events,
    coalesce(sum(units_lost), 0)::BIGINT AS shrink_units,
    coalesce(sum(loss), 0) AS shrink_value,
    coalesce(sum(loss) FILTER (theft_related_flag), 0) AS theft_related_shrink_value,
    count(*) FILTER (investigation_flag) AS investigation_events,
    gross_margin - shrink_value AS shrink_adjusted_margin,
    refund_amount + shrink_value AS return_shrink_leakage_value
FROM margin_events
WHERE kind = 'sale' OR (fiscal_year IS NOT NULL AND category IS NOT NULL)
GROUP BY fiscal_year, fiscal_quarter, category
HAVING bool_or(kind = 'sale')
