SELECT
    log_id, timestamp, employee_id, full_name, department, role, resource_type, action, location,
    is_after_hours, download_size_mb, rule_score, risk_level
FROM {roster_events} JOIN {account_scores} USING (employee_id)
WHERE sensitivity_level = 'Highly Confidential'
    AND action IN ('DOWNLOAD', 'COPY', 'SHARE', 'DELETE')
ORDER BY rule_score DESC, timestamp DESC, log_id LIMIT 50
