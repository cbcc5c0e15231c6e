WITH cells AS (
    SELECT
        'fact_sales' AS table_name, 'channel' AS attribute, channel AS attribute_value,
        quantity_sold AS n, net_sales_revenue AS value
    FROM fact_sales
    UNION ALL
    SELECT
        'fact_return', unnest(['channel', 'return_reason', 'category']),
        unnest([channel, return_reason, category]), returned_units, refund_amount
    FROM returns_enriched
    UNION ALL
    SELECT
        'fact_shrink_event',
        unnest(['shrink_reason', 'category', 'risk_profile', 'shrink_risk_level']),
        unnest([shrink_reason, category, store_risk_profile, shrink_risk_level]),
        shrink_units, estimated_shrink_value
    FROM shrink_enriched
    UNION ALL
    SELECT 'fact_purchase_order', 'order_status', order_status, ordered_units, ordered_cost
    FROM staged_purchase_orders
)
SELECT
    table_name, attribute, attribute_value, count(*) AS row_count, sum(n)::BIGINT AS units,
    sum(value)::DECIMAL(22, 2) AS amount
FROM cells
GROUP BY ALL
