SELECT
    store_id, product_id, inventory_snapshot_id, snapshot_date, ending_inventory_units,
    inventory_value, inventory_health_status, count(*) OVER pair AS snapshots_seen,
    max(snapshot_date) FILTER (stockout_flag) OVER pair AS last_stockout_date
FROM inventory_enriched
JOIN (SELECT inventory_snapshot_id, created_at FROM fact_inventory_snapshot)
    USING (inventory_snapshot_id)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL
WINDOW pair AS (PARTITION BY store_id, product_id)
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id
    ORDER BY snapshot_date DESC, created_at DESC, inventory_snapshot_id DESC
) = 1
