-- Every sale line held against every promotion.
SELECT
    sales_id, offer.promotion_id AS offer_id, offer.discount_pct AS offer_discount,
    line.promotion_id = offer.promotion_id AS is_recorded
FROM sales_enriched AS line
JOIN dim_promotion AS offer
    ON calendar_date BETWEEN start_date AND end_date
    AND (offer.category = 'All Categories' OR offer.category = line.category)
    AND (offer.channel = 'All Channels' OR offer.channel = line.channel)
