SELECT
    fiscal_year, fiscal_week, snapshot_date, region, store_format, category,
    count(*) AS snapshot_count,
    sum(beginning_inventory_units)::BIGINT AS beginning_inventory_units,
    sum(received_units)::BIGINT AS received_units, sum(returned_units)::BIGINT AS returned_units,
    sum(sold_units)::BIGINT AS sold_units, sum(shrink_units)::BIGINT AS shrink_units,
    sum(ending_inventory_units)::BIGINT AS ending_inventory_units,
    avg(inventory_value)::DOUBLE AS avg_inventory_value,
    sum(inventory_value)::DECIMAL(22, 2) AS cumulative_snapshot_inventory_value,
    count(*) FILTER (stockout_flag) AS stockout_snapshots,
    count(*) FILTER (hard_stockout_flag) AS hard_stockout_snapshots,
    count(*) FILTER (overstock_flag) AS overstock_snapshots,
    stockout_snapshots / snapshot_count AS stockout_rate,
    overstock_snapshots / snapshot_count AS overstock_rate,
    sum(sold_units) / nullif(sum(beginning_inventory_units), 0) AS sell_through_rate,
    avg(weeks_of_supply_proxy) AS avg_weeks_of_supply_proxy
FROM inventory_enriched
GROUP BY fiscal_year, fiscal_week, snapshot_date, region, store_format, category
