SELECT
    log_id, employee_id, timestamp, resource_type, action, location, download_size_mb, rule_score,
    final_risk_score, risk_level, is_anomaly
FROM {feed_events} JOIN {active_alerts} USING (employee_id)
