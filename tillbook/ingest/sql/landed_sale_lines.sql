SELECT
    f[1] AS sales_id, f[2] AS transaction_id, f[3]::BIGINT AS date_id, f[4] AS store_id,
    f[5] AS product_id, f[6] AS promotion_id, f[7] AS channel, f[8]::INT AS quantity_sold,
    f[9]::DECIMAL(10, 2) AS unit_price, f[10]::DECIMAL(6, 4) AS discount_pct,
    f[11]::DECIMAL(10, 2) AS final_sale_price, f[12]::DECIMAL(12, 2) AS gross_revenue,
    f[13]::DECIMAL(12, 2) AS net_sales_revenue, f[14]::DECIMAL(10, 2) AS unit_cost,
    f[15]::DECIMAL(12, 2) AS gross_margin, record_id AS source_record_id
FROM winning_records
WHERE table_name = 'fact_sales'
