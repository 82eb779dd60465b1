SELECT employee_id, full_name, department, final_risk_score, risk_level
FROM {employee_risk_scores} WHERE risk_level IS NOT NULL
ORDER BY final_risk_score DESC, employee_id LIMIT 10
