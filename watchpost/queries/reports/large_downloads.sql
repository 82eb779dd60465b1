SELECT
    log_id, employee_id, full_name, department, timestamp, resource_type, sensitivity_level,
    action, location, round(mb, 2)::DOUBLE AS download_size_mb, rule_score, is_after_hours,
    ip_address
FROM {roster_events} WHERE mb > 100 ORDER BY mb DESC, log_id
