SELECT
    employee_id, full_name, department, final_risk_score, risk_level, is_anomaly,
    CASE
        WHEN risk_level NOT IN ('Critical', 'High') THEN 'behavioural anomaly'
        WHEN is_anomaly THEN risk_level || ' risk level and behavioural anomaly'
        ELSE risk_level || ' risk level'
    END AS reason
FROM {employee_risk_scores} WHERE risk_level IN ('Critical', 'High') OR is_anomaly
