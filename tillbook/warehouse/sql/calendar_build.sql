WITH dates AS (
    SELECT order_date AS d FROM fact_purchase_order
    UNION ALL SELECT expected_delivery_date FROM fact_purchase_order
    UNION ALL SELECT delivered_date FROM fact_shipment
),
days AS (
    SELECT unnest(generate_series(min(d) - 400, max(d), INTERVAL 1 DAY))::DATE AS d FROM dates
),
year_starts AS (
    SELECT d + 1 AS first_day FROM days
    WHERE isodow(d) = 6 AND abs(d - make_date(year(d), 1, 31)) <= 3
)
SELECT
    strftime(d, '%Y%m%d')::BIGINT AS date_id, d AS calendar_date, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
    weekofyear(d)::INT AS week_of_year, isodow(d)::INT AS day_of_week, dayname(d) AS day_name,
    isodow(d) >= 6 AS is_weekend, month(d) >= 11 AS is_holiday_season,
    year(first_day)::INT AS fiscal_year, ((d - first_day) // 7 + 1)::INT AS fiscal_week,
    least((fiscal_week + 12) // 13, 4)::INT AS fiscal_quarter
FROM days ASOF JOIN year_starts ON d >= first_day
WHERE d >= (SELECT min(d) FROM dates)
