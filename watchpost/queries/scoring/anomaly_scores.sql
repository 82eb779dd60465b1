SELECT
    employee_id,
    raw_score,
    round_even(10000 * (1 - (raw_score - min(raw_score) OVER ())
        / (max(raw_score) OVER () - min(raw_score) OVER () + 1e-9)), 0) / 100 AS anomaly_score,
    raw_score < quantile_cont(raw_score, 0.08) OVER () AS is_anomaly
FROM forest_scores
