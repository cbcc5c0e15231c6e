WITH totals AS (
    SELECT
        fiscal_year, product_id,
        coalesce(sum(net), 0)::DECIMAL(22, 2) AS net_sales_revenue,
        coalesce(sum(markdown), 0)::DECIMAL(22, 2) AS markdown_loss,
        coalesce(sum(refund), 0)::DECIMAL(22, 2) AS refund_amount,
        coalesce(sum(loss), 0)::DECIMAL(22, 2) AS shrink_value,
        (markdown_loss + refund_amount + shrink_value)::DECIMAL(22, 2) AS margin_at_risk
    FROM product_events
    WHERE fiscal_year IS NOT NULL
    GROUP BY fiscal_year, product_id
)
SELECT
    fiscal_year, category,
    (row_number() OVER (peers ORDER BY margin_at_risk DESC, product_id))::INT AS risk_rank,
    product_id, product_name, net_sales_revenue, markdown_loss, refund_amount, shrink_value,
    margin_at_risk,
    margin_at_risk::DOUBLE / nullif(greatest(sum(margin_at_risk) OVER peers, 0), 0)::DOUBLE
        AS category_share
FROM totals JOIN dim_product USING (product_id)
WINDOW peers AS (PARTITION BY fiscal_year, category)
QUALIFY risk_rank <= 10
