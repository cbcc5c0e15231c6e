-- Every value of every mart as text, one per row.
SELECT 'mart_executive_kpis' AS mart, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_executive_kpis)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'mart_inventory_health', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_inventory_health)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'mart_return_shrink_leakage', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_return_shrink_leakage)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'mart_fulfillment_reliability', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_fulfillment_reliability)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'mart_store_category_profitability', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_store_category_profitability)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'mart_supplier_performance', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_supplier_performance)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
