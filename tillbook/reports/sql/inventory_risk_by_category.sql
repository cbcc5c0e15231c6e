SELECT
    fiscal_year, category, count(*) AS snapshot_count,
    count(*) FILTER (stockout_flag) AS stockout_snapshots,
    stockout_snapshots / snapshot_count AS stockout_rate,
    count(*) FILTER (overstock_flag) AS overstock_snapshots,
    overstock_snapshots / snapshot_count AS overstock_rate,
    sum(COLUMNS(['sold_units', 'ending_inventory_units']))::BIGINT
FROM inventory_enriched
GROUP BY fiscal_year, category
