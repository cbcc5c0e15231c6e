WITH policies (category, multiplier, weeks, minimum, cover) AS (
    VALUES
        ('Food & Beverage', 0.75, 7, 18, 1.6), ('Household Essentials', 0.75, 9, 22, 2.75),
        ('Beauty', 1.1, 11, 24, 3.5), ('Hardlines', 1.1, 13, 28, 4.25),
        ('Apparel & Accessories', 1.25, 13, 28, 4.25),
        ('Home Furnishings & Decor', 1.25, 15, 32, 5.5)
),
pairs AS (
    SELECT store_id, product_id, coalesce(avg(units) FILTER (movement = 'sold'), 0.25) AS u
    FROM stock_movements
    GROUP BY ALL
)
-- Rounding to six places first removes floating-point noise, which is far below any true fraction.
SELECT
    store_id, product_id, category, u AS avg_weekly_units,
    greatest(ceil(round(greatest(u, 0.25) * coalesce(multiplier, 1.25), 6)), 1)::BIGINT
        AS safety_stock_units,
    greatest(ceil(round(greatest(u, 0.25) * coalesce(weeks, 10), 6)), coalesce(minimum, 24))::BIGINT
        AS overstock_threshold,
    greatest(ceil(round(u * coalesce(cover, 3.5) + 7, 6)), safety_stock_units + 2)::BIGINT
        AS opening_units
FROM pairs
JOIN dim_store USING (store_id)
JOIN dim_product USING (product_id)
LEFT JOIN policies USING (category)
