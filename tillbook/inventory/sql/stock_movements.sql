-- Units per store, product, week and kind of movement.
WITH moved AS (
    SELECT 'sold' AS movement, store_id, product_id, date_id, quantity_sold AS n FROM fact_sales
    UNION ALL SELECT 'returned', store_id, product_id, date_id, returned_units FROM fact_return
    UNION ALL SELECT 'shrink', store_id, product_id, date_id, shrink_units FROM fact_shrink_event
    UNION ALL
    SELECT 'received', store_id, product_id, date_id, delivered_units
    FROM fact_shipment JOIN dim_calendar ON calendar_date = delivered_date
)
SELECT store_id, product_id, week_start, movement, coalesce(sum(n), 0)::BIGINT AS units
FROM moved JOIN calendar_sundays USING (date_id)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
