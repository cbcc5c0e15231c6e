WITH rates AS (
    SELECT 'mart_executive_kpis' AS mart, unnest([
        'gross_margin_rate', 'unit_return_rate', 'stockout_snapshot_rate',
        'overstock_snapshot_rate', 'fulfillment_delay_rate']) AS column_name
    UNION ALL SELECT 'mart_inventory_health',
        unnest(['stockout_rate', 'overstock_rate', 'sell_through_rate'])
    UNION ALL SELECT 'mart_fulfillment_reliability',
        unnest(['delay_rate', 'on_time_delivery_rate', 'short_shipment_rate'])
    UNION ALL SELECT 'mart_supplier_performance', unnest(['delay_rate', 'short_shipment_rate'])
)
SELECT
    mart, column_name AS rate_column, count(cell.mart) AS row_count,
    count(*) FILTER (rate < 0 OR (rate > 1 AND column_name <> 'sell_through_rate')) AS invalid_rows,
    min(rate) AS min_rate, max(rate) AS max_rate
FROM rates
LEFT JOIN (SELECT *, try_cast(value AS DOUBLE) AS rate FROM mart_cells) AS cell
    USING (mart, column_name)
GROUP BY rates.mart, rates.column_name
