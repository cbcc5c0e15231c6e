WITH overall AS (
    SELECT
        fiscal_year, category, count(*) AS n, count(DISTINCT supplier_id) AS suppliers,
        count(*) FILTER (delayed_flag) / n AS delayed,
        count(*) FILTER (short_shipment_flag) / n AS short
    FROM fiscal_deliveries
    GROUP BY fiscal_year, category
),
parts AS (
    SELECT * FROM overall
    UNION ALL BY NAME
    SELECT
        fiscal_year, category, avg_delay_days AS week_delay, avg_actual_lead_time_days AS week_lead
    FROM mart_fulfillment_reliability
    UNION ALL BY NAME
    SELECT fiscal_year, category, avg_delay_days, avg_actual_lead_time_days, reliability_score
    FROM mart_supplier_performance
)
SELECT
    fiscal_year, category,
    max(n) AS fulfillment_shipment_count, max(delayed) AS fulfillment_delay_rate,
    max(short) AS fulfillment_short_shipment_rate, avg(week_delay) AS fulfillment_avg_delay_days,
    avg(week_lead) AS fulfillment_avg_lead_time_days,
    max(suppliers) AS supplier_count,
    max(n) AS supplier_shipment_count, max(delayed) AS supplier_delay_rate,
    max(short) AS supplier_short_shipment_rate, avg(avg_delay_days) AS supplier_avg_delay_days,
    avg(avg_actual_lead_time_days) AS supplier_avg_lead_time_days,
    avg(reliability_score)::DOUBLE AS supplier_reliability_score
FROM parts
GROUP BY fiscal_year, category
