WITH cases AS (
    SELECT
        fiscal_year, store_id, category AS case_category,
        fiscal_year = 2023 AND high_margin_risk_next_year IS NOT NULL AS trains,
        COLUMNS(* EXCLUDE (
            fiscal_year, store_id, store_name, next_year_margin_risk_rate,
            target_threshold_p75_margin_risk_rate, high_margin_risk_next_year
        ))::VARCHAR
    FROM risk_features
),
cells AS (
    SELECT *, feature IN ('region', 'store_format', 'category') AS is_text
    FROM cases UNPIVOT INCLUDE NULLS (
        text FOR feature IN (COLUMNS(* EXCLUDE (fiscal_year, store_id, case_category, trains)))
    )
),
numbers AS (
    SELECT
        *, try_cast(text AS DOUBLE) AS given,
        median(given) FILTER (trains) OVER (PARTITION BY feature) AS fill,
        coalesce(given, fill) AS x
    FROM cells
    WHERE NOT is_text
),
scales AS (
    SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM numbers
    WHERE trains AND fill IS NOT NULL
    GROUP BY feature
),
levels AS (
    SELECT
        feature, text AS level,
        first(text) OVER (PARTITION BY feature ORDER BY count(*) DESC, text) AS commonest
    FROM cells
    WHERE is_text AND trains AND text IS NOT NULL
    GROUP BY feature, text
)
SELECT fiscal_year, store_id, case_category AS category, feature, (x - mean) / scale AS value
FROM numbers JOIN scales USING (feature)
UNION ALL
SELECT
    fiscal_year, store_id, case_category, feature || '=' || level,
    (coalesce(text, commonest) = level)::DOUBLE
FROM cells JOIN levels USING (feature)
