SELECT
    date_id, calendar_date, year AS calendar_year, quarter AS calendar_quarter,
    month AS calendar_month, month_name, week_of_year, day_of_week, day_name, is_weekend,
    is_holiday_season, fiscal_year,
    ((calendar_date - first_day) // 7 + 1)::INT AS fiscal_week,
    CASE WHEN fiscal_week = 53 THEN 4 ELSE (fiscal_week + 12) // 13 END::INT AS fiscal_quarter
FROM dim_calendar
LEFT JOIN (
    VALUES
        (2023, DATE '2023-01-29', DATE '2024-02-03'),
        (2024, DATE '2024-02-04', DATE '2025-02-01'),
        (2025, DATE '2025-02-02', DATE '2026-01-31')
) AS years (fiscal_year, first_day, last_day) ON calendar_date BETWEEN first_day AND last_day
