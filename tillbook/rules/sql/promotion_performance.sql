WITH reach AS (
    SELECT offer_id AS promotion_id, count(*) AS n, count(*) FILTER (is_recorded) / n AS uptake_rate
    FROM eligible_pairs
    GROUP BY offer_id
),
refunds AS (SELECT sales_id, sum(refund_amount) AS refunded FROM fact_return GROUP BY sales_id)
SELECT
    promotion_id, promotion_duration_days, discount_band, coalesce(n, 0) AS eligible_lines,
    uptake_rate, count(sales_id) AS sales_lines,
    coalesce(sum(quantity_sold), 0)::BIGINT AS units_sold,
    coalesce(sum(net_sales_revenue), 0)::DECIMAL(22, 2) AS net_sales_revenue,
    coalesce(sum(gross_margin), 0)::DECIMAL(22, 2) AS gross_margin,
    coalesce(sum(markdown_loss), 0)::DECIMAL(22, 2) AS markdown_loss,
    coalesce(sum(refunded), 0)::DECIMAL(22, 2) AS refund_amount
FROM staged_promotions
LEFT JOIN reach USING (promotion_id)
LEFT JOIN staged_sales USING (promotion_id)
LEFT JOIN refunds USING (sales_id)
GROUP BY promotion_id, promotion_duration_days, discount_band, n, uptake_rate
