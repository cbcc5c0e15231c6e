SELECT
    sales_id, transaction_id, date_id, calendar_date, fiscal_year, fiscal_quarter, fiscal_week,
    calendar_month, month_name, is_weekend, is_holiday_season,
    store_id, store_name, region, state, city, store_format, store_size_band,
    risk_profile AS store_risk_profile, fulfillment_enabled,
    product_id, sku, product_name, product.category, subcategory, brand_type, price_band,
    return_risk_level, shrink_risk_level,
    promotion_id, promotion_name, promotion_type, discount_band,
    line.channel, quantity_sold, line.unit_price, line.unit_cost, line.discount_pct,
    final_sale_price, gross_revenue, net_sales_revenue, gross_margin, gross_margin_rate,
    markdown_amount_per_unit, markdown_loss
FROM staged_sales AS line
LEFT JOIN fiscal_calendar USING (date_id)
LEFT JOIN staged_stores USING (store_id)
LEFT JOIN staged_products AS product USING (product_id)
LEFT JOIN staged_promotions USING (promotion_id)
