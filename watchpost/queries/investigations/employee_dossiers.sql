WITH volumes AS (
    SELECT employee_id, resource_type, sum(mb) AS volume
    FROM {events} WHERE resource_type IS NOT NULL GROUP BY ALL HAVING volume > 0
), ranked AS (
    SELECT employee_id, list(resource_type ORDER BY volume DESC, resource_type) AS resources
    FROM volumes GROUP BY employee_id
)
SELECT
    employee_id, full_name, department, role, final_risk_score, anomaly_score, is_anomaly,
    after_hours_pct, total_download_mb, foreign_ip_events,
    coalesce(resources[:3], []) AS top_resources
FROM {employee_risk_scores} LEFT JOIN ranked USING (employee_id) WHERE risk_level = 'Critical'
