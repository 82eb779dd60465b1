SELECT
    log_id, timestamp, resource_type, sensitivity_level, action, location, ip_address,
    device_type, download_size_mb, session_duration_min, access_failed, is_after_hours,
    is_weekend, rule_score, risk_level
FROM {access_logs_enriched} WHERE employee_id = 'EMP1000000' ORDER BY timestamp DESC, log_id
