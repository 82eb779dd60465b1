SELECT
    employee_id, full_name, department, employment_status, hire_date, final_risk_score,
    risk_level, total_download_mb, highly_conf_accesses, share_events
FROM {employee_risk_scores}
WHERE final_risk_score > 30 AND employment_status IN ('On_Leave', 'Terminating')
ORDER BY final_risk_score DESC, employee_id
