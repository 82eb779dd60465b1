SELECT employee_id, full_name, department, role, employment_status, final_risk_score, risk_level
FROM {employee_risk_scores} WHERE risk_level IN ('Critical', 'High')
ORDER BY final_risk_score DESC, employee_id
