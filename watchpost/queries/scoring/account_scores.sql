-- Every account's profile and scores, on the roster or not.
SELECT
    *,
    round(0.6 * avg_rule_score + 0.4 * anomaly_score, 10) AS blend,
    round_even(round(blend * 100, 8), 0) / 100 AS final_risk_score,
    ['Low', 'Medium', 'High', 'Critical'][
        1 + (blend >= 30)::INT + (blend >= 50)::INT + (blend >= 70)::INT
    ] AS risk_level
FROM {employee_profiles} JOIN {anomaly_scores} USING (employee_id)
