WITH policies (category, frequency, cover, pack) AS (
    VALUES
        ('Food & Beverage', 1, 1.7, 12), ('Household Essentials', 2, 2.25, 12), ('Beauty', 3, 3, 6),
        ('Apparel & Accessories', 4, 3.75, 4), ('Hardlines', 4, 3.75, 4),
        ('Home Furnishings & Decor', 5, 4.5, 4)
),
due AS (
    SELECT
        *,
        greatest(week_start_date - 3, (SELECT min(calendar_date) FROM dim_calendar)) AS order_date,
        ceil(round(weekly_units_sold * coalesce(cover, 4.5) / coalesce(pack, 4), 6)) AS packs
    FROM weekly_demand LEFT JOIN policies USING (category)
    WHERE weekly_units_sold >= 2 AND week_of_year % coalesce(frequency, 4) = 0
)
SELECT
    store_id, product_id, year, week_of_year, supplier_id, order_date,
    order_date + average_lead_time_days AS expected_delivery_date,
    (packs * coalesce(pack, 4))::BIGINT AS ordered_units, unit_cost,
    expected_delivery_date > (SELECT max(calendar_date) FROM dim_calendar) AS is_open
FROM due LEFT JOIN primary_supplier USING (product_id)
