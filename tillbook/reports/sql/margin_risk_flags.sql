SELECT
    fiscal_year, store_id, category, margin_risk_rate,
    quantile_cont(margin_risk_rate, 0.5) OVER () AS p50,
    quantile_cont(margin_risk_rate, 0.75) OVER () AS p75,
    quantile_cont(margin_risk_rate, 0.9) OVER () AS p90,
    (margin_risk_rate >= p75)::INT AS high_margin_risk_flag,
    (margin_risk_rate >= p90)::INT AS critical_margin_risk_flag
FROM risk_features
