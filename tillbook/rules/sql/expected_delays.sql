SELECT
    po_line_id,
    greatest(0.02, least(0.45,
        CASE delay_risk_level WHEN 'High' THEN 0.28 WHEN 'Medium' THEN 0.16 ELSE 0.07 END
        + if(supplier_region = 'Asia-Pacific', 0.07, 0)
        + if(category IN ('Hardlines', 'Apparel & Accessories', 'Home Furnishings & Decor'),
            0.03, 0)
        + if(month(order_date) >= 11, 0.06, 0)
        + if(reliability_score >= 92, -0.04, if(reliability_score < 78, 0.05, 0))
    ))::DOUBLE AS delay_probability,
    delay_probability * ordered_cost AS exposed_cost
FROM staged_purchase_orders
LEFT JOIN dim_supplier USING (supplier_id)
LEFT JOIN dim_product USING (product_id)
