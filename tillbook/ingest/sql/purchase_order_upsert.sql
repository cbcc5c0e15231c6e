WITH landed AS (
    SELECT
        f[1] AS po_line_id, f[2] AS purchase_order_id, f[3] AS supplier_id, f[4] AS product_id,
        f[5] AS store_id, f[6]::DATE AS order_date, f[7]::DATE AS expected_delivery_date,
        f[8]::INT AS ordered_units, f[9]::DECIMAL(10, 2) AS unit_cost, f[10] AS order_status,
        record_id
    FROM winning_records
    WHERE table_name = 'fact_purchase_order'
),
original AS (SELECT * EXCLUDE (created_at) FROM fact_purchase_order),
same AS (SELECT * EXCLUDE (record_id) FROM landed INTERSECT SELECT * FROM original)
SELECT
    landed.* EXCLUDE (record_id), original.order_status AS previous_status,
    record_id AS source_record_id,
    CASE
        WHEN original.po_line_id IS NULL THEN 'inserted'
        WHEN po_line_id IN (SELECT po_line_id FROM same) THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM landed LEFT JOIN original USING (po_line_id)
UNION ALL
SELECT *, order_status, NULL, 'unchanged' FROM original ANTI JOIN landed USING (po_line_id)
