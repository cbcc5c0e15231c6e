WITH spread AS (
    SELECT lever, quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.95) AS p95
    FROM lever_moves
    WHERE preset = 'Return reduction'
    GROUP BY lever
),
bounded AS (
    SELECT
        *, current_value AS c, if(factor IS NULL, current_value, simulated_value) AS p,
        CASE
            WHEN p05 IS NULL THEN [0, if(is_rate, 1, 1.5 * greatest(c, p, 1))]
            WHEN preset = 'Operational stress test'
                THEN [0, if(is_rate, 1, greatest(1.5 * greatest(p95, c, p), 5))]
            WHEN is_rate
                THEN [greatest(0, 0.8 * least(p05, c, p)), least(1, 1.25 * greatest(p95, c, p))]
            ELSE [greatest(0, 0.75 * least(p05, c, p)), greatest(1.25 * p95, c, p, 1)]
        END AS ends
    FROM lever_moves JOIN spread USING (lever)
)
SELECT
    fiscal_year, store_id, category, preset, lever, p05, p95, ends[1] AS lower_bound,
    if(is_rate AND ends[2] <= ends[1], least(1, ends[1] + 0.05), ends[2]) AS upper_bound
FROM bounded
