SELECT
    risk.department, employment_status,
    count(DISTINCT employee_id) AS total_employees,
    count(DISTINCT employee_id) FILTER (risk_level = 'Critical') AS critical_employees,
    count(DISTINCT employee_id) FILTER (risk_level IN ('Critical', 'High')) AS high_risk_employees,
    count(DISTINCT employee_id) FILTER (is_anomaly) AS anomalies_detected,
    count(log_id) AS total_access_events,
    count(*) FILTER (rule_score >= 60) AS high_risk_events,
    high_risk_events / greatest(total_access_events, 1) AS high_risk_rate
FROM {employee_risk_scores} AS risk LEFT JOIN {events} USING (employee_id)
GROUP BY risk.department, employment_status
