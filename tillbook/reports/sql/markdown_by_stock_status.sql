WITH stock AS (
    SELECT
        store_id, product_id, snapshot_date - dayofweek(snapshot_date)::INT + 7 AS sunday,
        inventory_health_status
    FROM inventory_enriched
    JOIN (SELECT inventory_snapshot_id, created_at FROM fact_inventory_snapshot)
        USING (inventory_snapshot_id)
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id, sunday
        ORDER BY created_at DESC, inventory_snapshot_id DESC
    ) = 1
),
totals AS (
    SELECT
        fiscal_year, store_id, category,
        coalesce(inventory_health_status, 'No Snapshot') AS stock_status,
        count(*) AS sales_lines, count(*) FILTER (discount_pct > 0) AS discounted_lines,
        coalesce(sum(quantity_sold), 0)::BIGINT AS units_sold,
        coalesce(sum(net_sales_revenue), 0)::DECIMAL(22, 2) AS net_sales_revenue,
        coalesce(sum(gross_margin), 0)::DECIMAL(22, 2) AS gross_margin,
        coalesce(sum(markdown_loss), 0)::DECIMAL(22, 2) AS markdown_loss
    FROM (SELECT *, calendar_date - dayofweek(calendar_date)::INT AS sunday FROM sales_enriched)
    LEFT JOIN stock USING (store_id, product_id, sunday)
    WHERE fiscal_year IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    if(net_sales_revenue > 0, markdown_loss::DOUBLE / net_sales_revenue::DOUBLE, NULL)
        AS markdown_loss_rate
FROM totals
