SELECT
    return_id, sales_id,
    (final_sale_price::DECIMAL(22, 2) * returned_units)::DECIMAL(22, 2) AS expected_refund,
    (refund_amount - expected_refund)::DECIMAL(22, 2) AS refund_difference,
    (returned_on.calendar_date - sold_on.calendar_date)::INT AS lag_days,
    (sum(coalesce(returned_units, 0)) OVER so_far)::BIGINT AS cumulative_returned_units,
    coalesce(cumulative_returned_units > quantity_sold, false) AS over_returned,
    coalesce(refund.store_id <> sale.store_id, false) AS other_store
FROM fact_return AS refund
JOIN fact_sales AS sale USING (sales_id)
LEFT JOIN dim_calendar AS returned_on ON returned_on.date_id = refund.date_id
LEFT JOIN dim_calendar AS sold_on ON sold_on.date_id = sale.date_id
WINDOW so_far AS (PARTITION BY sales_id ORDER BY returned_on.calendar_date NULLS LAST, return_id)
