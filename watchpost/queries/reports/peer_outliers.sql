SELECT
    employee_id, full_name, department, final_risk_score, total_download_mb, after_hours_pct,
    round((avg(final_risk_score) OVER peers)::DECIMAL(18, 10), 2)::DOUBLE AS dept_avg_risk,
    round((avg(total_download_mb) OVER peers)::DECIMAL(30, 8), 2)::DOUBLE AS dept_avg_download,
    round((avg(after_hours_pct) OVER peers)::DECIMAL(18, 12), 4)::DOUBLE AS dept_avg_after_hrs,
    round((final_risk_score / nullif(dept_avg_risk, 0))::DECIMAL(18, 10), 2)::DOUBLE
        AS risk_vs_dept_ratio
FROM {employee_risk_scores} WHERE department IS NOT NULL
WINDOW peers AS (PARTITION BY department)
QUALIFY risk_level IN ('Critical', 'High')
ORDER BY risk_vs_dept_ratio DESC, employee_id
