WITH facts AS (
    SELECT
        'mart_executive_kpis' AS mart,
        unnest(['units_sold', 'net_sales_revenue', 'gross_margin']) AS column_name,
        unnest([sum(quantity_sold)::BIGINT, sum(net_sales_revenue), sum(gross_margin)]) AS total
    FROM fact_sales
    UNION ALL
    SELECT
        'mart_return_shrink_leakage', unnest(['returned_units', 'refund_amount']),
        unnest([sum(returned_units)::BIGINT, sum(refund_amount)])
    FROM fact_return
    UNION ALL
    SELECT
        'mart_return_shrink_leakage', unnest(['shrink_units', 'shrink_value']),
        unnest([sum(shrink_units)::BIGINT, sum(estimated_shrink_value)])
    FROM fact_shrink_event
)
SELECT
    column_name AS measure, mart,
    coalesce(sum(try_cast(value AS DECIMAL(22, 2))), 0)::DECIMAL(22, 2) AS mart_total,
    coalesce(total, 0)::DECIMAL(22, 2) AS fact_total,
    (mart_total - fact_total)::DECIMAL(22, 2) AS difference, difference = 0 AS reconciled
FROM facts LEFT JOIN mart_cells USING (mart, column_name)
GROUP BY mart, column_name, total
