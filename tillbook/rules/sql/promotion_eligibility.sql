SELECT
    sales_id, count(offer_id) AS eligible_promotions,
    first(offer_id ORDER BY offer_discount DESC NULLS LAST, offer_id) AS best_promotion_id,
    max(offer_discount) AS best_discount_pct,
    if(promotion_id IS NULL, if(eligible_promotions > 0, 'missed', 'none'),
        if(bool_or(is_recorded), 'applied', 'not_eligible')) AS status
FROM fact_sales LEFT JOIN eligible_pairs USING (sales_id)
GROUP BY sales_id, promotion_id
