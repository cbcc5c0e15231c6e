SELECT * FROM (
    VALUES
        ('dim_calendar', 'date_id'), ('dim_store', 'store_id'), ('dim_product', 'product_id'),
        ('dim_supplier', 'supplier_id'), ('dim_promotion', 'promotion_id'),
        ('fact_sales', 'sales_id'), ('fact_return', 'return_id'),
        ('fact_shrink_event', 'shrink_event_id'), ('fact_purchase_order', 'po_line_id'),
        ('fact_shipment', 'shipment_id'), ('fact_inventory_snapshot', 'inventory_snapshot_id')
) AS keys (table_name, column_name)
