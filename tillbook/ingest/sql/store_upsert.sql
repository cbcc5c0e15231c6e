WITH landed AS (
    SELECT
        f[1] AS store_id, f[2] AS store_name, f[3] AS region, f[4] AS state, f[5] AS city,
        f[6] AS store_format, f[7]::INT AS store_size_sqft, f[8]::DATE AS opened_date,
        f[9] AS risk_profile, f[10]::BOOLEAN AS fulfillment_enabled, record_id
    FROM winning_records
    WHERE table_name = 'dim_store'
),
same AS (SELECT * EXCLUDE (record_id) FROM landed INTERSECT SELECT * FROM dim_store)
SELECT
    landed.* EXCLUDE (record_id), original.risk_profile AS previous_risk_profile,
    record_id AS source_record_id,
    CASE
        WHEN original.store_id IS NULL THEN 'inserted'
        WHEN store_id IN (SELECT store_id FROM same) THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM landed LEFT JOIN dim_store AS original USING (store_id)
UNION ALL
SELECT *, risk_profile, NULL, 'unchanged' FROM dim_store ANTI JOIN landed USING (store_id)
