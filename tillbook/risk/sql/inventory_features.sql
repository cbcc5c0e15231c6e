SELECT
    fiscal_year, region, store_format, category,
    avg(COLUMNS('^(stockout|overstock|sell_through)_rate$')) AS "inventory_\1_rate",
    avg(avg_weeks_of_supply_proxy) AS avg_weeks_of_supply,
    avg(avg_inventory_value) AS avg_inventory_value
FROM mart_inventory_health
GROUP BY ALL
