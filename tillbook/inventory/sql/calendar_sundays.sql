SELECT date_id, calendar_date, calendar_date - dayofweek(calendar_date)::INT AS week_start
FROM dim_calendar
