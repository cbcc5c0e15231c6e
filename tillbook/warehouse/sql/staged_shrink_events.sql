SELECT
    *,
    coalesce(shrink_reason IN ('Theft', 'Organized Retail Crime'), false) AS theft_related_flag
FROM fact_shrink_event
