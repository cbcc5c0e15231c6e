WITH booked AS (
    SELECT
        store_id, product_id, week_start, stands,
        unnest(['sold', 'returned', 'shrink', 'received']) AS movement,
        unnest([sold_units, returned_units, shrink_units, received_units]) AS booked_units
    FROM counted_snapshots
    WHERE stands
)
SELECT
    store_id, product_id, week_start, movement, coalesce(units, 0) AS fact_units,
    coalesce(booked_units, 0)::BIGINT AS snapshot_units, fact_units - snapshot_units AS difference,
    coalesce(stands, false) AS has_snapshot
FROM stock_movements FULL JOIN booked USING (store_id, product_id, week_start, movement)
WHERE difference <> 0
