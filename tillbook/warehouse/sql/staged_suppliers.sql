SELECT
    *,
    if(reliability_score >= 90, 'Reliable', if(reliability_score >= 80, 'Moderate', 'Unstable'))
        AS supplier_reliability_band
FROM dim_supplier
