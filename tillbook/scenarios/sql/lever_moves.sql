-- One row per case, preset and lever; `factor` is null where the preset leaves the lever alone.
WITH presets (preset, factors) AS (
    VALUES
        ('Inventory recovery', MAP {
            'inventory_stockout_rate': 0.7, 'inventory_overstock_rate': 0.7,
            'avg_weeks_of_supply': 0.7}),
        ('Return reduction', MAP {'refund_rate_value': 0.55, 'markdown_loss_rate': 0.75}),
        ('Leakage reduction', MAP {
            'markdown_loss_rate': 0.6, 'refund_rate_value': 0.6, 'shrink_rate_value': 0.6}),
        ('Supply chain improvement', MAP {
            'supplier_avg_lead_time_days': 0.8, 'fulfillment_avg_lead_time_days': 0.85}),
        ('Operational stress test', MAP {
            'inventory_stockout_rate': 1.6, 'refund_rate_value': 1.75, 'shrink_rate_value': 2.0,
            'supplier_avg_lead_time_days': 1.2, 'fulfillment_avg_lead_time_days': 1.2,
            'inventory_overstock_rate': 1.5, 'markdown_loss_rate': 1.5, 'avg_weeks_of_supply': 1.5})
),
levers AS (
    SELECT fiscal_year, store_id, category, lever, value
    FROM risk_features UNPIVOT INCLUDE NULLS (
        value FOR lever IN (
            gross_margin_rate, markdown_loss_rate, refund_rate_value, shrink_rate_value,
            inventory_stockout_rate, inventory_overstock_rate, avg_weeks_of_supply,
            supplier_avg_lead_time_days, fulfillment_avg_lead_time_days
        )
    )
)
SELECT
    levers.*, preset, factors[lever] AS factor, contains(lever, '_rate') AS is_rate,
    coalesce(value, 0) AS current_value,
    least(greatest(current_value * coalesce(factor, 1), 0), if(is_rate, 1, NULL)) AS simulated_value
FROM levers, presets
