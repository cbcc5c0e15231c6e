-- Snapshots with their week; `stands` marks the last count of each store, product and week.
SELECT
    *,
    row_number() OVER (
        PARTITION BY store_id, product_id, week_start
        ORDER BY created_at DESC, inventory_snapshot_id DESC
    ) = 1 AS stands
FROM fact_inventory_snapshot JOIN calendar_sundays USING (date_id)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
