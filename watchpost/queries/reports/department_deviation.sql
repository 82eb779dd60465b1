SELECT
    employee_id, full_name, department,
    final_risk_score AS employee_risk_score,
    round((avg(final_risk_score) OVER peers)::DECIMAL(18, 10), 2)::DOUBLE AS dept_avg_risk,
    final_risk_score - avg(final_risk_score) OVER peers AS deviation_from_dept_avg,
    total_download_mb, after_hours_pct
FROM {employee_risk_scores} WHERE department IS NOT NULL
WINDOW peers AS (PARTITION BY department)
ORDER BY round(deviation_from_dept_avg, 10) DESC, employee_id LIMIT 30
