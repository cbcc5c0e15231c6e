WITH checked AS (
    SELECT 'fact_purchase_order' AS table_name, po_line_id AS record_id, unnest([
        if((supplier_id IN (SELECT supplier_id FROM dim_supplier)) IS TRUE, NULL, 'no_supplier'),
        if((product_id IN (SELECT product_id FROM dim_product)) IS TRUE, NULL, 'no_product'),
        if((store_id IN (SELECT store_id FROM dim_store)) IS TRUE, NULL, 'no_store'),
        if(ordered_units <= 0, 'non_positive_ordered_units', NULL),
        if(unit_cost <= 0, 'non_positive_unit_cost', NULL),
        if(expected_delivery_date < order_date, 'expected_before_order_date', NULL)
    ]) AS rule
    FROM fact_purchase_order
    UNION ALL
    SELECT 'fact_shipment', shipment_id, unnest([
        if(po_line_id IS NULL, 'no_order', NULL),
        if(order_status <> 'Delivered', 'order_not_delivered', NULL),
        if(shipped_date < order_date, 'shipped_before_order_date', NULL),
        if(shipped_units <= 0, 'non_positive_shipped_units', NULL),
        if(delivered_units <= 0, 'non_positive_delivered_units', NULL),
        if(delivered_units > shipped_units, 'delivered_units_exceed_shipped_units', NULL),
        if(delivered_date < shipped_date, 'delivered_before_shipped_date', NULL),
        if(delay_days < 0, 'negative_delay_days', NULL),
        if(delayed_flag AND delay_days <= 0, 'delayed_flag_without_delay_days', NULL),
        if(NOT delayed_flag AND delay_days > 0, 'delay_days_without_delayed_flag', NULL)
    ])
    FROM fact_shipment LEFT JOIN fact_purchase_order USING (purchase_order_id)
)
SELECT DISTINCT * FROM checked WHERE rule IS NOT NULL
