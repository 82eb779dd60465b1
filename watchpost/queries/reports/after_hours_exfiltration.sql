SELECT
    log_id, timestamp, employee_id, full_name, department, resource_type, action, location,
    round(mb, 2)::DOUBLE AS download_mb, rule_score
FROM {roster_events}
WHERE is_after_hours AND sensitivity_level IN ('Highly Confidential', 'Confidential')
    AND action IN ('DOWNLOAD', 'COPY', 'SHARE') AND mb > 50
ORDER BY rule_score DESC, mb DESC, log_id
