SELECT
    *,
    return_lines / nullif(sales_lines, 0) AS line_return_rate,
    returned_units / nullif(units_sold, 0) AS unit_return_rate
FROM (SELECT count(*) AS sales_lines, sum(quantity_sold)::BIGINT AS units_sold FROM fact_sales)
POSITIONAL JOIN (
    SELECT
        count(*) AS return_lines, sum(returned_units)::BIGINT AS returned_units,
        sum(refund_amount)::DECIMAL(22, 2) AS refund_amount
    FROM fact_return
)
