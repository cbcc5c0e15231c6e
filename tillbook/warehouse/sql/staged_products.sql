SELECT
    *,
    unit_price - unit_cost AS unit_margin,
    if(unit_price >= 100, 'High Price', if(unit_price >= 25, 'Mid Price', 'Low Price'))
        AS price_band
FROM dim_product
