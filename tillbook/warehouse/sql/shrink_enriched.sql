SELECT
    shrink_event_id, date_id, calendar_date, fiscal_year, fiscal_quarter, fiscal_week,
    is_holiday_season,
    store_id, region, state, city, store_format, risk_profile AS store_risk_profile,
    product_id, category, subcategory, brand_type, price_band, shrink_risk_level,
    shrink_reason, theft_related_flag, shrink_units, estimated_shrink_value, investigation_flag,
    if(estimated_shrink_value >= 250, 'High Value Event',
        if(estimated_shrink_value >= 100, 'Medium Value Event', 'Low Value Event'))
        AS shrink_value_band
FROM staged_shrink_events
LEFT JOIN fiscal_calendar USING (date_id)
LEFT JOIN staged_stores USING (store_id)
LEFT JOIN staged_products USING (product_id)
