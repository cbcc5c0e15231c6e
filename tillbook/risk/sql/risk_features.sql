WITH cases AS (
    SELECT
        fiscal_year, store_id, category, store_name, region, store_format, net_sales_revenue,
        gross_margin, gross_margin_rate, margin_at_risk, markdown_loss, refund_amount, shrink_value,
        transactions, units_sold,
        stock.* EXCLUDE (fiscal_year, region, store_format, category),
        supply.* EXCLUDE (fiscal_year, category),
        (100 * margin_at_risk)::BIGINT / (100 * net_sales_revenue)::BIGINT AS margin_risk_rate,
        coalesce(markdown_loss, 0)::DOUBLE / net_sales_revenue AS markdown_loss_rate,
        refund_amount::DOUBLE / net_sales_revenue AS refund_rate_value,
        shrink_value::DOUBLE / net_sales_revenue AS shrink_rate_value,
        coalesce(gross_margin::DOUBLE / nullif(units_sold, 0), 0) AS gross_margin_dollars_per_unit,
        coalesce(net_sales_revenue::DOUBLE / nullif(transactions, 0), 0) AS revenue_per_transaction,
        coalesce(units_sold / nullif(transactions, 0), 0) AS units_per_transaction
    FROM mart_store_category_profitability
    LEFT JOIN inventory_features AS stock USING (fiscal_year, region, store_format, category)
    LEFT JOIN supply_features AS supply USING (fiscal_year, category)
    WHERE net_sales_revenue > 0
        AND fiscal_year IS NOT NULL AND store_id IS NOT NULL AND category IS NOT NULL
)
SELECT
    this.*,
    later.margin_risk_rate AS next_year_margin_risk_rate,
    quantile_cont(this.margin_risk_rate, 0.75) OVER () AS target_threshold_p75_margin_risk_rate,
    (later.margin_risk_rate >= target_threshold_p75_margin_risk_rate)::INT
        AS high_margin_risk_next_year
FROM cases AS this
LEFT JOIN cases AS later
    ON later.store_id = this.store_id AND later.category = this.category
    AND later.fiscal_year = this.fiscal_year + 1
