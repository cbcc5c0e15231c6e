WITH weeks AS (
    SELECT
        *,
        week_start
            - 7 * (row_number() OVER (PARTITION BY store_id, product_id ORDER BY week_start))::INT
            AS run
    FROM counted_snapshots
    WHERE stands AND stockout_flag
),
episodes AS (
    SELECT
        store_id, product_id, min(week_start) AS start_date, max(week_start) + 6 AS end_date,
        count(*)::INT AS weeks, coalesce(sum(sold_units), 0)::BIGINT AS sold_units
    FROM weeks
    GROUP BY store_id, product_id, run
)
SELECT
    *,
    (
        SELECT count(*) FROM fact_shipment AS shipment
        WHERE shipment.store_id = episodes.store_id AND shipment.product_id = episodes.product_id
            AND delivered_date > expected_delivery_date
            AND expected_delivery_date <= end_date AND delivered_date >= start_date
    ) AS late_shipments
FROM episodes
