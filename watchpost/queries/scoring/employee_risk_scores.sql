SELECT
    employees.*, total_events, total_download_mb, after_hours_pct, failed_pct, high_sens_pct,
    foreign_ip_events, avg_rule_score, anomaly_score, final_risk_score, risk_level, is_anomaly,
    after_hours_events, weekend_events, failed_attempts, highly_conf_accesses, proxy_events,
    delete_events, share_events, unique_resources, sum_rule_score, max_rule_score,
    max_single_download_mb
FROM employees LEFT JOIN {account_scores} USING (employee_id)
