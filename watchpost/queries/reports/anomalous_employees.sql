SELECT
    employee_id, full_name, department, role, anomaly_score, final_risk_score, risk_level,
    total_download_mb, foreign_ip_events, after_hours_pct, failed_pct
FROM {employee_risk_scores} WHERE is_anomaly ORDER BY anomaly_score DESC, employee_id
