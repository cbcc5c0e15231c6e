WITH traced AS (
    SELECT e.*, (
        SELECT {'supplier_id': h.supplier_id, 'delayed': coalesce(h.delayed_flag, false)}
        FROM fact_shipment AS h
        WHERE h.store_id = e.from_store AND h.product_id = e.from_product
            AND h.delivered_units > 0 AND h.delivered_date <= c.calendar_date
        ORDER BY h.delivered_date DESC, h.shipment_id DESC
        LIMIT 1
    ) AS source
    FROM product_events AS e LEFT JOIN dim_calendar AS c ON c.date_id = e.from_day
    WHERE e.fiscal_year IS NOT NULL
),
totals AS (
    SELECT
        fiscal_year, source.supplier_id AS supplier_id, category, source.delayed AS delayed,
        count(line) AS sales_lines,
        coalesce(sum(net), 0)::DECIMAL(22, 2) AS net_sales_revenue,
        coalesce(sum(markdown), 0)::DECIMAL(22, 2) AS markdown_loss,
        coalesce(sum(refund), 0)::DECIMAL(22, 2) AS refund_amount,
        coalesce(sum(loss), 0)::DECIMAL(22, 2) AS shrink_value
    FROM traced
    GROUP BY ALL
)
SELECT
    *, (markdown_loss + refund_amount + shrink_value)::DECIMAL(22, 2) AS margin_at_risk,
    if(net_sales_revenue > 0, margin_at_risk::DOUBLE / net_sales_revenue::DOUBLE, NULL)
        AS margin_risk_rate
FROM totals
