SELECT
    table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(value) FILTER (copies > 1) AS failures, failures = 0 AS passed
FROM primary_keys
LEFT JOIN (SELECT *, count(*) AS copies FROM staged_cells GROUP BY ALL)
    USING (table_name, column_name)
GROUP BY table_name, column_name
