WITH original AS (SELECT * EXCLUDE (created_at) FROM fact_sales),
same AS (
    SELECT * EXCLUDE (source_record_id) FROM landed_sale_lines INTERSECT SELECT * FROM original
)
SELECT
    *,
    CASE
        WHEN sales_id IN (SELECT sales_id FROM same) THEN 'unchanged'
        WHEN sales_id IN (SELECT sales_id FROM original) THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM landed_sale_lines
UNION ALL
SELECT *, NULL, 'unchanged' FROM original ANTI JOIN landed_sale_lines USING (sales_id)
