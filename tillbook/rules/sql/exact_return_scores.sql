WITH factors AS (
    SELECT
        sales_id, net_sales_revenue,
        CASE category
            WHEN 'Apparel & Accessories' THEN 0.12 WHEN 'Home Furnishings & Decor' THEN 0.07
            WHEN 'Hardlines' THEN 0.055 WHEN 'Household Essentials' THEN 0.018
            WHEN 'Food & Beverage' THEN 0.006 ELSE 0.035
        END::DECIMAL(19, 3)
        * CASE channel
            WHEN 'Store' THEN 0.8 WHEN 'Online' THEN 1.65 WHEN 'Drive Up' THEN 1.2
            WHEN 'Same-Day Delivery' THEN 1.35 ELSE 1.0
        END
        * CASE return_risk_level WHEN 'Low' THEN 0.8 WHEN 'High' THEN 1.25 ELSE 1.0 END
        * if(discount_pct >= 0.30, 0.85, if(discount_pct >= 0.15, 0.92, 1.0))
        * if(calendar_month >= 11, 1.15, 1.0) AS uncapped
    FROM sales_enriched
)
SELECT sales_id, least(uncapped, 0.22) AS probability, probability * net_sales_revenue AS refund
FROM factors
