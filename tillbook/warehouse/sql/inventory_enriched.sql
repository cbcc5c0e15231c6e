SELECT
    inventory_snapshot_id, date_id, calendar_date AS snapshot_date, fiscal_year, fiscal_quarter,
    fiscal_week, is_holiday_season,
    store_id, region, state, city, store_format, store_size_band,
    risk_profile AS store_risk_profile, fulfillment_enabled,
    product_id, category, subcategory, brand_type, price_band, unit_cost, unit_price,
    return_risk_level, shrink_risk_level,
    beginning_inventory_units, received_units, returned_units, sold_units, shrink_units,
    ending_inventory_units, available_inventory_units, inventory_value, sell_through_rate,
    stockout_flag, hard_stockout_flag, overstock_flag,
    ending_inventory_units / nullif(sold_units, 0) AS weeks_of_supply_proxy,
    if(stockout_flag, 'Stockout Risk', if(overstock_flag, 'Overstock Risk', 'Healthy'))
        AS inventory_health_status
FROM staged_inventory_snapshots
LEFT JOIN fiscal_calendar USING (date_id)
LEFT JOIN staged_stores USING (store_id)
LEFT JOIN staged_products USING (product_id)
