SELECT
    shipment_id, purchase_order_id, po_line_id,
    shipment.supplier_id, supplier_name, supplier_region, average_lead_time_days,
    reliability_score, delay_risk_level, supplier_reliability_band,
    shipment.store_id, region, state, city, store_format, fulfillment_enabled,
    shipment.product_id, category, subcategory, brand_type, price_band,
    order_date, line.expected_delivery_date AS po_expected_delivery_date, shipped_date,
    shipment.expected_delivery_date, delivered_date, ordered_units, shipped_units, delivered_units,
    short_shipped_units, short_shipment_flag, ordered_cost, delayed_flag, delay_days,
    actual_transit_days, date_diff('day', order_date, delivered_date)::INT AS actual_lead_time_days,
    if(delayed_flag, 'Delayed', if(short_shipment_flag, 'Short Shipped', 'On Time / Complete'))
        AS fulfillment_status
FROM staged_shipments AS shipment
LEFT JOIN staged_suppliers USING (supplier_id)
LEFT JOIN staged_stores USING (store_id)
LEFT JOIN staged_products USING (product_id)
LEFT JOIN staged_purchase_orders AS line USING (purchase_order_id)
