SELECT 'staging' AS layer, 'stg_calendar' AS model, count(*) AS row_count FROM fiscal_calendar
UNION ALL SELECT 'staging', 'stg_stores', count(*) FROM staged_stores
UNION ALL SELECT 'staging', 'stg_products', count(*) FROM staged_products
UNION ALL SELECT 'staging', 'stg_suppliers', count(*) FROM staged_suppliers
UNION ALL SELECT 'staging', 'stg_promotions', count(*) FROM staged_promotions
UNION ALL SELECT 'staging', 'stg_sales', count(*) FROM staged_sales
UNION ALL SELECT 'staging', 'stg_returns', count(*) FROM staged_returns
UNION ALL SELECT 'staging', 'stg_shrink_events', count(*) FROM staged_shrink_events
UNION ALL SELECT 'staging', 'stg_purchase_orders', count(*) FROM staged_purchase_orders
UNION ALL SELECT 'staging', 'stg_shipments', count(*) FROM staged_shipments
UNION ALL SELECT 'staging', 'stg_inventory_snapshots', count(*) FROM staged_inventory_snapshots
UNION ALL SELECT 'intermediate', 'sales_enriched', count(*) FROM sales_enriched
UNION ALL SELECT 'intermediate', 'returns_enriched', count(*) FROM returns_enriched
UNION ALL SELECT 'intermediate', 'shrink_enriched', count(*) FROM shrink_enriched
UNION ALL SELECT 'intermediate', 'inventory_enriched', count(*) FROM inventory_enriched
UNION ALL SELECT 'intermediate', 'fulfillment_enriched', count(*) FROM fulfillment_enriched
UNION ALL SELECT 'marts', 'mart_executive_kpis', count(*) FROM mart_executive_kpis
UNION ALL SELECT 'marts', 'mart_inventory_health', count(*) FROM mart_inventory_health
UNION ALL SELECT 'marts', 'mart_return_shrink_leakage', count(*) FROM mart_return_shrink_leakage
UNION ALL SELECT 'marts', 'mart_fulfillment_reliability', count(*) FROM mart_fulfillment_reliability
UNION ALL SELECT 'marts', 'mart_store_category_profitability', count(*)
    FROM mart_store_category_profitability
UNION ALL SELECT 'marts', 'mart_supplier_performance', count(*) FROM mart_supplier_performance
