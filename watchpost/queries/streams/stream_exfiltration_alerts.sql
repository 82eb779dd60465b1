SELECT
    log_id, timestamp, employee_id, full_name, employees.department, employment_status,
    resource_type, action, location, download_size_mb AS download_mb, rule_score
FROM {feed_events} JOIN employees USING (employee_id)
WHERE is_after_hours AND sensitivity_level IN ('Highly Confidential', 'Confidential') AND mb > 50
