WITH events AS (
    SELECT * FROM margin_events
    UNION ALL BY NAME
    SELECT
        'snapshot' AS kind, fiscal_year, fiscal_quarter, inventory_value, stockout_flag,
        overstock_flag
    FROM inventory_enriched
    UNION ALL BY NAME
    SELECT
        'delivery' AS kind, fiscal_year, fiscal_quarter, delayed_flag, delay_days,
        short_shipped_units AS units_short
    FROM fiscal_deliveries
)
SELECT
    fiscal_year, fiscal_quarter,
    count(DISTINCT transaction_id) AS total_transactions,
    count(*) FILTER (kind = 'sale') AS sales_lines,
    sum(quantity_sold)::BIGINT AS units_sold,
    sum(gross) AS gross_revenue, sum(net) AS net_sales_revenue, sum(margin) AS gross_margin,
    gross_margin::DOUBLE / nullif(net_sales_revenue, 0) AS gross_margin_rate,
    sum(markdown) AS markdown_loss,
    count(*) FILTER (kind = 'return') AS return_lines,
    coalesce(sum(units_back), 0)::BIGINT AS returned_units,
    coalesce(sum(refund), 0) AS refund_amount,
    net_sales_revenue - refund_amount AS return_adjusted_revenue,
    returned_units / nullif(units_sold, 0) AS unit_return_rate,
    count(*) FILTER (kind = 'loss') AS shrink_events,
    coalesce(sum(units_lost), 0)::BIGINT AS shrink_units,
    coalesce(sum(loss), 0) AS shrink_value,
    count(*) FILTER (investigation_flag) AS investigation_events,
    gross_margin - shrink_value AS shrink_adjusted_margin,
    count(*) FILTER (kind = 'snapshot') AS inventory_snapshots,
    coalesce(avg(inventory_value), 0) AS avg_snapshot_inventory_value,
    count(*) FILTER (stockout_flag) AS stockout_snapshots,
    count(*) FILTER (overstock_flag) AS overstock_snapshots,
    stockout_snapshots / nullif(inventory_snapshots, 0) AS stockout_snapshot_rate,
    overstock_snapshots / nullif(inventory_snapshots, 0) AS overstock_snapshot_rate,
    count(*) FILTER (kind = 'delivery') AS shipment_count,
    count(*) FILTER (delayed_flag) AS delayed_shipments,
    coalesce(avg(delay_days), 0) AS avg_delay_days,
    coalesce(sum(units_short), 0)::BIGINT AS short_shipped_units,
    delayed_shipments / nullif(shipment_count, 0) AS fulfillment_delay_rate,
    coalesce(markdown_loss, 0) + refund_amount + shrink_value AS margin_at_risk
FROM events
WHERE kind = 'sale' OR fiscal_year IS NOT NULL
GROUP BY fiscal_year, fiscal_quarter
HAVING sales_lines > 0
