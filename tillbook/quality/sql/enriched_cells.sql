-- Every value of every enriched table as text, one per row.
SELECT 'sales_enriched' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_enriched)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'returns_enriched', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM returns_enriched)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'shrink_enriched', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM shrink_enriched)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'inventory_enriched', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM inventory_enriched)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'fulfillment_enriched', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM fulfillment_enriched)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
