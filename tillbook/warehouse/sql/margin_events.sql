-- Sale lines, returns and losses in one list; `kind` tells them apart.
SELECT
    'sale' AS kind, fiscal_year, fiscal_quarter, store_id, category, transaction_id,
    quantity_sold, gross_revenue AS gross, net_sales_revenue AS net, gross_margin AS margin,
    markdown_loss AS markdown
FROM sales_enriched
UNION ALL BY NAME
SELECT
    'return' AS kind, fiscal_year, fiscal_quarter, store_id, category,
    returned_units AS units_back, refund_amount AS refund, return_loss_flag
FROM returns_enriched
UNION ALL BY NAME
SELECT
    'loss' AS kind, fiscal_year, fiscal_quarter, store_id, category, shrink_units AS units_lost,
    estimated_shrink_value AS loss, theft_related_flag, investigation_flag
FROM shrink_enriched
