WITH unknown_ids AS (
    SELECT table_name, record_id, [
        if((date_id IN (SELECT date_id FROM dim_calendar)) IS TRUE, NULL, 'no_date'),
        if((store_id IN (SELECT store_id FROM dim_store)) IS TRUE, NULL, 'no_store'),
        if((product_id IN (SELECT product_id FROM dim_product)) IS TRUE, NULL, 'no_product')
    ] AS rules
    FROM (
        SELECT
            'fact_shrink_event' AS table_name, shrink_event_id AS record_id, date_id, store_id,
            product_id
        FROM fact_shrink_event
        UNION ALL
        SELECT 'fact_inventory_snapshot', inventory_snapshot_id, date_id, store_id, product_id
        FROM fact_inventory_snapshot
    )
),
checked AS (
    SELECT * FROM unknown_ids
    UNION ALL
    SELECT 'fact_return', return_id, [
        if(sale.sales_id IS NULL, 'no_sale', NULL),
        if(returned_units > quantity_sold, 'exceeds_sold_units', NULL),
        if(refund_amount <= 0, 'non_positive_refund', NULL)
    ]
    FROM fact_return LEFT JOIN fact_sales AS sale USING (sales_id)
    UNION ALL
    SELECT 'fact_shrink_event', shrink_event_id, [
        if(shrink_units <= 0, 'non_positive_units', NULL),
        if(estimated_shrink_value <= 0, 'non_positive_value', NULL)
    ]
    FROM fact_shrink_event
    UNION ALL
    SELECT 'fact_shrink_event', shrink_event_id, ['no_sales_activity']
    FROM fact_shrink_event
    ANTI JOIN (SELECT * FROM fact_sales WHERE quantity_sold IS NOT NULL)
        USING (date_id, store_id, product_id)
    UNION ALL
    SELECT 'fact_inventory_snapshot', inventory_snapshot_id, ['negative_' || measure]
    FROM (
        SELECT inventory_snapshot_id, COLUMNS('_units$|_value$')::DOUBLE
        FROM fact_inventory_snapshot
    )
    UNPIVOT (value FOR measure IN (COLUMNS('_units$|_value$')))
    WHERE value < 0
)
SELECT * FROM (SELECT table_name, record_id, unnest(rules) AS rule FROM checked)
WHERE rule IS NOT NULL
