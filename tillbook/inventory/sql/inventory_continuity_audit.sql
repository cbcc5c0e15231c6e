WITH followed AS (
    SELECT
        *,
        (week_start - lag(week_start) OVER series) // 7 - 1 AS gap,
        lag(ending_inventory_units::BIGINT) OVER series AS carried,
        beginning_inventory_units::BIGINT + received_units + returned_units - sold_units
            - shrink_units AS balance
    FROM counted_snapshots
    WHERE stands
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY week_start)
),
findings AS (
    SELECT inventory_snapshot_id, 'missing_weeks' AS finding, gap AS difference
    FROM followed WHERE gap > 0
    UNION ALL
    SELECT inventory_snapshot_id, 'opening_break', beginning_inventory_units - carried
    FROM followed WHERE gap = 0 AND beginning_inventory_units <> carried
    UNION ALL
    SELECT inventory_snapshot_id, 'balance_break', ending_inventory_units - greatest(balance, 0)
    FROM followed WHERE balance IS NOT NULL AND ending_inventory_units <> greatest(balance, 0)
    UNION ALL
    SELECT inventory_snapshot_id, 'superseded', NULL FROM counted_snapshots WHERE NOT stands
)
SELECT inventory_snapshot_id, finding, store_id, product_id, week_start, difference
FROM findings JOIN counted_snapshots USING (inventory_snapshot_id)
