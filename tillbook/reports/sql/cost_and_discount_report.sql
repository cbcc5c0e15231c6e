WITH totals AS (
    SELECT
        fiscal_year, store_id, category, count(*) AS sales_lines,
        count(*) FILTER (
            quantity_sold IS NULL OR unit_price IS NULL OR discount_pct IS NULL
            OR unit_cost IS NULL OR gross_margin IS NULL
        ) AS incomplete_lines,
        coalesce(sum(quantity_sold * unit_price), 0)::DECIMAL(22, 2) AS gross,
        coalesce(sum(quantity_sold * unit_price * discount_pct), 0)::DECIMAL(28, 6) AS discount,
        coalesce(sum(quantity_sold * unit_cost), 0)::DECIMAL(22, 2) AS goods,
        coalesce(sum(gross_margin), 0)::DECIMAL(22, 2) AS recorded
    FROM fact_sales
    LEFT JOIN (SELECT date_id, fiscal_year FROM fiscal_calendar) USING (date_id)
    LEFT JOIN (SELECT product_id, category FROM dim_product) USING (product_id)
    GROUP BY ALL
)
SELECT
    fiscal_year, store_id, category, sales_lines, incomplete_lines, gross AS gross_sales_amount,
    discount AS discount_amount, discount::DOUBLE / nullif(gross, 0)::DOUBLE AS discount_rate,
    (gross - discount)::DECIMAL(28, 6) AS net_sales_amount, goods AS cost_of_goods_sold,
    (net_sales_amount - goods)::DECIMAL(28, 6) AS gross_margin_amount,
    recorded AS recorded_gross_margin,
    (recorded - gross_margin_amount)::DECIMAL(28, 6) AS margin_difference
FROM totals
