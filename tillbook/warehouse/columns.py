"""Ordered output columns of the enriched tables and marts."""

SALES_ENRICHED = """
    sales_id transaction_id date_id calendar_date fiscal_year fiscal_quarter fiscal_week
    calendar_month month_name is_weekend is_holiday_season store_id store_name region state city
    store_format store_size_band store_risk_profile fulfillment_enabled product_id sku
    product_name category subcategory brand_type price_band return_risk_level shrink_risk_level
    promotion_id promotion_name promotion_type discount_band channel quantity_sold unit_price
    unit_cost discount_pct final_sale_price gross_revenue net_sales_revenue gross_margin
    gross_margin_rate markdown_amount_per_unit markdown_loss
""".split()

RETURNS_ENRICHED = """
    return_id sales_id transaction_id date_id return_date fiscal_year fiscal_quarter fiscal_week
    store_id region state city store_format store_risk_profile product_id category subcategory
    brand_type price_band return_risk_level channel return_reason return_condition
    return_loss_flag returned_units refund_amount original_quantity_sold
    original_net_sales_revenue original_gross_margin refund_to_sale_ratio
""".split()

SHRINK_ENRICHED = """
    shrink_event_id date_id calendar_date fiscal_year fiscal_quarter fiscal_week
    is_holiday_season store_id region state city store_format store_risk_profile product_id
    category subcategory brand_type price_band shrink_risk_level shrink_reason
    theft_related_flag shrink_units estimated_shrink_value investigation_flag shrink_value_band
""".split()

INVENTORY_ENRICHED = """
    inventory_snapshot_id date_id snapshot_date fiscal_year fiscal_quarter fiscal_week
    is_holiday_season store_id region state city store_format store_size_band store_risk_profile
    fulfillment_enabled product_id category subcategory brand_type price_band unit_cost
    unit_price return_risk_level shrink_risk_level beginning_inventory_units received_units
    returned_units sold_units shrink_units ending_inventory_units available_inventory_units
    inventory_value sell_through_rate stockout_flag hard_stockout_flag overstock_flag
    weeks_of_supply_proxy inventory_health_status
""".split()

FULFILLMENT_ENRICHED = """
    shipment_id purchase_order_id po_line_id supplier_id supplier_name supplier_region
    average_lead_time_days reliability_score delay_risk_level supplier_reliability_band store_id
    region state city store_format fulfillment_enabled product_id category subcategory
    brand_type price_band order_date po_expected_delivery_date shipped_date
    expected_delivery_date delivered_date ordered_units shipped_units delivered_units
    short_shipped_units short_shipment_flag ordered_cost delayed_flag delay_days
    actual_transit_days actual_lead_time_days fulfillment_status
""".split()

EXECUTIVE_KPIS = """
    fiscal_year fiscal_quarter total_transactions sales_lines units_sold gross_revenue
    net_sales_revenue gross_margin gross_margin_rate markdown_loss return_lines returned_units
    refund_amount return_adjusted_revenue unit_return_rate shrink_events shrink_units
    shrink_value investigation_events shrink_adjusted_margin inventory_snapshots
    avg_snapshot_inventory_value stockout_snapshots overstock_snapshots stockout_snapshot_rate
    overstock_snapshot_rate shipment_count delayed_shipments avg_delay_days short_shipped_units
    fulfillment_delay_rate margin_at_risk
""".split()

INVENTORY_HEALTH = """
    fiscal_year fiscal_week snapshot_date region store_format category snapshot_count
    beginning_inventory_units received_units returned_units sold_units shrink_units
    ending_inventory_units avg_inventory_value cumulative_snapshot_inventory_value
    stockout_snapshots hard_stockout_snapshots overstock_snapshots stockout_rate overstock_rate
    sell_through_rate avg_weeks_of_supply_proxy
""".split()

RETURN_SHRINK_LEAKAGE = """
    fiscal_year fiscal_quarter category units_sold net_sales_revenue gross_margin return_lines
    returned_units refund_amount damaged_unsellable_refund_amount unit_return_rate
    return_adjusted_revenue shrink_events shrink_units shrink_value theft_related_shrink_value
    investigation_events shrink_adjusted_margin return_shrink_leakage_value
""".split()

FULFILLMENT_RELIABILITY = """
    fiscal_year fiscal_quarter fiscal_week supplier_region delay_risk_level
    supplier_reliability_band category shipment_count supplier_count ordered_units shipped_units
    delivered_units short_shipped_units delayed_shipments short_shipments delay_rate
    on_time_delivery_rate short_shipment_rate avg_delay_days max_delay_days
    avg_actual_lead_time_days avg_actual_transit_days
""".split()

STORE_CATEGORY_PROFITABILITY = """
    fiscal_year region store_id store_name store_format category transactions units_sold
    gross_revenue net_sales_revenue gross_margin gross_margin_rate markdown_loss returned_units
    refund_amount shrink_units shrink_value return_adjusted_revenue shrink_adjusted_margin
    margin_at_risk
""".split()

SUPPLIER_PERFORMANCE = """
    fiscal_year fiscal_quarter supplier_id supplier_name supplier_region delay_risk_level
    supplier_reliability_band reliability_score category shipment_count stores_served
    products_supplied ordered_units shipped_units delivered_units short_shipped_units
    delayed_shipments short_shipments delay_rate short_shipment_rate avg_delay_days
    max_delay_days avg_actual_lead_time_days supplier_performance_status
""".split()
