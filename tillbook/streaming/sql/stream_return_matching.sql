SELECT
    return_id, refund.sales_id, refund_amount, sale.sales_id IS NOT NULL AS matched, transaction_id,
    net_sales_revenue AS original_net_sales_revenue,
    refund_amount::DOUBLE / nullif(net_sales_revenue, 0) AS refund_to_sale_ratio
FROM fact_return AS refund
LEFT JOIN fact_sales AS sale
    ON sale.sales_id = refund.sales_id
    AND sale.created_at
        BETWEEN refund.created_at - to_hours(60 * 24) AND refund.created_at + to_hours(7 * 24)
