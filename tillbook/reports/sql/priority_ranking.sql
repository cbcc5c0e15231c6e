WITH scored AS (
    SELECT
        fiscal_year, store_id, category, unnest(['margin', 'stockout', 'overstock']) AS basis,
        unnest([
            margin_at_risk::DOUBLE,
            inventory_stockout_rate * net_sales_revenue,
            inventory_overstock_rate * avg_inventory_value
        ]) AS priority_score
    FROM risk_features
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY fiscal_year, basis ORDER BY priority_score DESC NULLS LAST, store_id, category
    ) AS priority_rank
FROM scored
