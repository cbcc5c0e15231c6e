SELECT
    *,
    (date_diff('day', start_date, end_date) + 1)::INT AS promotion_duration_days,
    if(discount_pct >= 0.30, 'Deep Discount',
        if(discount_pct >= 0.15, 'Moderate Discount',
            if(discount_pct > 0, 'Light Discount', 'No Discount'))) AS discount_band
FROM dim_promotion
