-- The balance is carried from week to week by recursion.
WITH RECURSIVE weeks AS (
    SELECT week_start, min(date_id) AS date_id, row_number() OVER (ORDER BY week_start) AS n
    FROM calendar_sundays
    GROUP BY week_start
),
moved AS MATERIALIZED (
    SELECT
        store_id, product_id, n,
        coalesce(sum(units) FILTER (movement = 'received'), 0)::BIGINT AS received,
        coalesce(sum(units) FILTER (movement = 'sold'), 0)::BIGINT AS sold,
        coalesce(sum(units) FILTER (movement = 'returned'), 0)::BIGINT AS returned,
        coalesce(sum(units) FILTER (movement = 'shrink'), 0)::BIGINT AS lost
    FROM stock_movements JOIN weeks USING (week_start)
    GROUP BY ALL
),
rolled AS (
    SELECT store_id, product_id, 0::BIGINT AS n, 0::BIGINT AS beginning, opening_units AS ending
    FROM stock_policy_levels
    UNION ALL
    SELECT
        store_id, product_id, n, ending,
        greatest(ending + coalesce(received + returned - sold - lost, 0), 0)
    FROM (SELECT store_id, product_id, n + 1 AS n, ending FROM rolled)
    JOIN weeks USING (n)
    LEFT JOIN moved USING (store_id, product_id, n)
)
SELECT
    concat_ws('-', 'INV', date_id, length(store_id), store_id, product_id) AS inventory_snapshot_id,
    date_id, store_id, product_id,
    beginning AS beginning_inventory_units, ending AS ending_inventory_units,
    coalesce(received, 0) AS received_units, coalesce(sold, 0) AS sold_units,
    coalesce(returned, 0) AS returned_units, coalesce(lost, 0) AS shrink_units,
    ending <= safety_stock_units AS stockout_flag, ending >= overstock_threshold AS overstock_flag,
    (unit_cost::DECIMAL(22, 2) * ending)::DECIMAL(22, 2) AS inventory_value
FROM rolled
JOIN weeks USING (n)
JOIN stock_policy_levels USING (store_id, product_id)
JOIN dim_product USING (product_id)
LEFT JOIN moved USING (store_id, product_id, n)
