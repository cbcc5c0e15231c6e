WITH indexed AS (
    SELECT
        store_id, category, fiscal_year, fiscal_quarter,
        sum(
            CASE WHEN m >= 11 THEN 1.45 WHEN m IN (7, 8) THEN 1.18 WHEN m <= 2 THEN 0.92 ELSE 1
            END::DOUBLE
            * if(is_weekend, 1.22, 1)
            * CASE fiscal_year WHEN 2023 THEN 1.03 WHEN 2025 THEN 0.96 ELSE 1 END
            * CASE store_format WHEN 'Large Format' THEN 1.45 WHEN 'Standard' THEN 1 ELSE 0.55 END
            * if(fulfillment_enabled, 1.12, 1)
            * CASE category
                WHEN 'Apparel & Accessories' THEN if(m IN (8, 11, 12), 1.35, 1)
                WHEN 'Beauty' THEN if(m IN (5, 11, 12), 1.2, 1)
                WHEN 'Household Essentials' THEN 1.1
                WHEN 'Food & Beverage' THEN if(m >= 11, 1.25, 1.05)
                WHEN 'Home Furnishings & Decor' THEN if(m IN (3, 4, 5, 11, 12), 1.2, 1)
                WHEN 'Hardlines' THEN if(m >= 11, 1.4, if(m IN (7, 8), 1.15, 1))
                ELSE 1
            END
        ) AS demand_index
    FROM
        dim_store,
        (SELECT DISTINCT category FROM dim_product WHERE category IS NOT NULL),
        (SELECT *, calendar_month AS m FROM fiscal_calendar WHERE fiscal_year IS NOT NULL)
    GROUP BY store_id, category, fiscal_year, fiscal_quarter
)
SELECT indexed.*, count(sales_id) AS sales_lines
FROM indexed LEFT JOIN sales_enriched USING (store_id, category, fiscal_year, fiscal_quarter)
GROUP BY ALL
