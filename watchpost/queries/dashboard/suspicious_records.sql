SELECT
    log_id, timestamp, employee_id, department, resource_type, sensitivity_level, action,
    location, download_size_mb, ip_address, rule_score
FROM {events} WHERE rule_score >= 70
