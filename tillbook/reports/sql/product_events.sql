-- Sale lines, returns and losses with the store, product and day at which the goods left the shelf.
SELECT
    fiscal_year, product_id, category, store_id AS from_store, product_id AS from_product,
    date_id AS from_day, 1 AS line, net_sales_revenue AS net, markdown_loss AS markdown
FROM sales_enriched
UNION ALL BY NAME
SELECT
    r.fiscal_year, r.product_id, r.category, s.store_id AS from_store,
    s.product_id AS from_product, s.date_id AS from_day, r.refund_amount AS refund
FROM returns_enriched AS r LEFT JOIN fact_sales AS s USING (sales_id)
UNION ALL BY NAME
SELECT
    fiscal_year, product_id, category, store_id AS from_store, product_id AS from_product,
    date_id AS from_day, estimated_shrink_value AS loss
FROM shrink_enriched
