WITH marked AS (
    SELECT
        fiscal_year, store_id, category, fiscal_week, sold_units AS sold, shrink_units AS lost,
        available_inventory_units, ending_inventory_units,
        fiscal_week = max(fiscal_week) OVER (PARTITION BY fiscal_year, store_id, category)
            AS is_last
    FROM inventory_enriched
    WHERE fiscal_year IS NOT NULL
)
SELECT
    fiscal_year, store_id, category, count(DISTINCT fiscal_week) AS weeks,
    coalesce(sum(sold), 0)::BIGINT AS sold_units, coalesce(sum(lost), 0)::BIGINT AS shrink_units,
    coalesce(sum(available_inventory_units), 0)::BIGINT AS available_units,
    coalesce(sum(ending_inventory_units) FILTER (is_last), 0)::BIGINT AS closing_units,
    shrink_units / nullif(available_units, 0) AS shrink_rate_units,
    sold_units / nullif(sold_units + closing_units, 0) AS sell_through_rate,
    closing_units / nullif(sold_units / weeks, 0) AS weeks_of_supply
FROM marked
GROUP BY fiscal_year, store_id, category
