-- Every value of every staged table as text, one per row.
SELECT 'dim_calendar' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM fiscal_calendar)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_store', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_stores)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_product', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_supplier', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_suppliers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_promotion', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_promotions)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'fact_sales', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_sales)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'fact_return', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_returns)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'fact_shrink_event', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_shrink_events)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'fact_purchase_order', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_purchase_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'fact_shipment', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_shipments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'fact_inventory_snapshot', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_inventory_snapshots)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
