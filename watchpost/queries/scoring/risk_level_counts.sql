SELECT risk_level, count(*) AS employee_count
FROM {employee_risk_scores} WHERE risk_level IS NOT NULL
GROUP BY ALL ORDER BY employee_count DESC, risk_level
