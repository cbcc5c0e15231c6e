WITH activity AS (
    SELECT
        date_id, store_id, product_id, coalesce(sum(quantity_sold), 0)::BIGINT AS sold_units,
        coalesce(sum(net_sales_revenue), 0)::DECIMAL(22, 2) AS net_sales_revenue
    FROM fact_sales
    WHERE date_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
),
losses AS (SELECT date_id, store_id, product_id, count(*) AS n FROM fact_shrink_event GROUP BY ALL)
SELECT
    activity.*,
    least(
        0.12,
        CASE shrink_risk_level
            WHEN 'Low' THEN 0.006 WHEN 'Medium' THEN 0.014 WHEN 'High' THEN 0.03 ELSE 0.01
        END::DOUBLE
        * CASE risk_profile
            WHEN 'Low' THEN 0.85 WHEN 'Medium' THEN 1.35 WHEN 'High' THEN 2 ELSE 1
        END
        * CASE category
            WHEN 'Apparel & Accessories' THEN 1.1 WHEN 'Beauty' THEN 1.45
            WHEN 'Household Essentials' THEN 1.05 WHEN 'Food & Beverage' THEN 0.75
            WHEN 'Home Furnishings & Decor' THEN 0.7 WHEN 'Hardlines' THEN 1.4 ELSE 1
        END
        * if(is_holiday_season, 1.18, 1)
        * if(sold_units >= 8, 1.3, if(sold_units >= 4, 1.15, 1))
    ) AS shrink_probability,
    coalesce(n, 0) AS shrink_events
FROM activity
LEFT JOIN losses USING (date_id, store_id, product_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_calendar USING (date_id)
