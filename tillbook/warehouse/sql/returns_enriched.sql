SELECT
    return_id, sales_id, transaction_id, refund.date_id, calendar_date AS return_date,
    fiscal_year, fiscal_quarter, fiscal_week,
    refund.store_id, region, state, city, store_format, risk_profile AS store_risk_profile,
    refund.product_id, category, subcategory, brand_type, price_band, return_risk_level,
    refund.channel, return_reason, return_condition, return_loss_flag, returned_units,
    refund_amount, quantity_sold AS original_quantity_sold,
    net_sales_revenue AS original_net_sales_revenue, gross_margin AS original_gross_margin,
    refund_amount::DOUBLE / nullif(net_sales_revenue, 0) AS refund_to_sale_ratio
FROM staged_returns AS refund
LEFT JOIN fiscal_calendar USING (date_id)
LEFT JOIN staged_stores USING (store_id)
LEFT JOIN staged_products USING (product_id)
LEFT JOIN fact_sales USING (sales_id)
