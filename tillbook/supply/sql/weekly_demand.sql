SELECT
    store_id, product_id, year, week_of_year, min(calendar_date) AS week_start_date,
    coalesce(sum(quantity_sold), 0)::BIGINT AS weekly_units_sold, category,
    first(line.unit_cost ORDER BY sales_id) FILTER (line.unit_cost IS NOT NULL) AS unit_cost,
    bool_or(is_holiday_season) AS is_holiday_week
FROM fact_sales AS line
JOIN dim_calendar USING (date_id)
LEFT JOIN dim_product USING (product_id)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY store_id, product_id, year, week_of_year, category
