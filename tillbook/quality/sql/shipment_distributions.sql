SELECT
    column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
    min(x) AS minimum, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM (SELECT unnest(['delay_days', 'actual_transit_days', 'short_shipped_units']) AS column_name)
LEFT JOIN (
    SELECT column_name, try_cast(value AS DOUBLE) AS x
    FROM staged_cells
    WHERE table_name = 'fact_shipment'
) USING (column_name)
GROUP BY column_name
