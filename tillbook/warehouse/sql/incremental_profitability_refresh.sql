WITH loaded AS (
    SELECT true AS is_sale, date_id, store_id, product_id, created_at FROM fact_sales
    UNION ALL SELECT false, date_id, store_id, product_id, created_at FROM fact_return
    UNION ALL SELECT false, date_id, store_id, product_id, created_at FROM fact_shrink_event
),
last_loads AS (
    SELECT fiscal_year AS y, store_id AS s, category AS c, max(created_at) AS last_loaded_at
    FROM loaded
    LEFT JOIN fiscal_calendar USING (date_id)
    LEFT JOIN dim_product USING (product_id)
    WHERE is_sale OR (fiscal_year IS NOT NULL AND store_id IS NOT NULL AND category IS NOT NULL)
    GROUP BY ALL
)
SELECT
    fiscal_year, store_id, category, transactions, units_sold, net_sales_revenue, gross_margin,
    gross_margin_rate, markdown_loss, refund_amount, shrink_value, margin_at_risk, last_loaded_at
FROM mart_store_category_profitability
JOIN last_loads
    ON y IS NOT DISTINCT FROM fiscal_year
    AND s IS NOT DISTINCT FROM store_id
    AND c IS NOT DISTINCT FROM category
