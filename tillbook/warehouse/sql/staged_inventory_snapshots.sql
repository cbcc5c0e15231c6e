SELECT
    *,
    beginning_inventory_units::BIGINT + received_units + returned_units
        AS available_inventory_units,
    sold_units / nullif(beginning_inventory_units, 0) AS sell_through_rate,
    coalesce(sold_units > 0 AND ending_inventory_units = 0, false) AS hard_stockout_flag
FROM fact_inventory_snapshot
