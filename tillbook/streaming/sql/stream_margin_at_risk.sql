WITH events AS (
    SELECT store_id, date_id, net_sales_revenue AS net, markdown_loss AS markdown FROM staged_sales
    UNION ALL BY NAME
    SELECT store_id, date_id, refund_amount AS refund FROM fact_return
    UNION ALL BY NAME
    SELECT store_id, date_id, estimated_shrink_value AS loss FROM fact_shrink_event
)
SELECT
    store_id, week_start,
    coalesce(sum(net), 0)::DECIMAL(22, 2) AS net_sales_revenue,
    coalesce(sum(markdown), 0)::DECIMAL(22, 2) AS markdown_loss,
    coalesce(sum(refund), 0)::DECIMAL(22, 2) AS refund_amount,
    coalesce(sum(loss), 0)::DECIMAL(22, 2) AS shrink_value,
    (markdown_loss + refund_amount + shrink_value)::DECIMAL(22, 2) AS margin_at_risk,
    if(net_sales_revenue > 0, margin_at_risk::DOUBLE / net_sales_revenue, NULL) AS margin_risk_rate
FROM events JOIN calendar_sundays USING (date_id)
WHERE store_id IS NOT NULL
GROUP BY store_id, week_start
