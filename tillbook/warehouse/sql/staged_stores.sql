SELECT
    *,
    if(store_size_sqft >= 170000, 'Large', if(store_size_sqft >= 90000, 'Standard', 'Small'))
        AS store_size_band
FROM dim_store
