SELECT
    fiscal_year, store_id, category, preset, lever, current_value, simulated_value,
    abs(simulated_value - current_value) > if(is_rate, 0.0005, 0.05) AS changed
FROM lever_moves
