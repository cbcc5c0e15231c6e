-- The latest accepted record of each table and key, with its fields as `f`.
SELECT table_name, record_id, fields AS f
FROM landed_records
WHERE status = 'accepted'
QUALIFY row_number() OVER (
    PARTITION BY table_name, fields[1] ORDER BY received_at DESC, record_id DESC
) = 1
