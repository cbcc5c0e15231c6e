WITH totals AS (
    SELECT
        unnest(['sold', 'returned', 'shrink', 'received']) AS movement,
        unnest([
            (SELECT sum(quantity_sold) FROM fact_sales),
            (SELECT sum(returned_units) FROM fact_return),
            (SELECT sum(shrink_units) FROM fact_shrink_event),
            (SELECT sum(delivered_units) FROM fact_shipment WHERE delivered_date < '2026-02-01')
        ]) AS in_fact,
        unnest([sum(sold_units), sum(returned_units), sum(shrink_units), sum(received_units)])
            AS in_book
    FROM fact_inventory_snapshot
)
SELECT
    movement, coalesce(in_fact, 0)::BIGINT AS fact_units,
    coalesce(in_book, 0)::BIGINT AS inventory_units, fact_units - inventory_units AS difference
FROM totals
