SELECT
    employee_id, full_name, department, role, employment_status, final_risk_score, risk_level,
    anomaly_score, total_events,
    round(total_download_mb::DECIMAL(30, 8), 2)::DOUBLE AS total_download_mb,
    round((100 * after_hours_pct)::DECIMAL(18, 10), 1)::DOUBLE AS after_hours_pct,
    foreign_ip_events, is_anomaly
FROM {employee_risk_scores} ORDER BY final_risk_score DESC, employee_id LIMIT 20
