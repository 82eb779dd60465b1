SELECT
    employee_id, full_name, department,
    count(*) AS delete_count,
    count(DISTINCT resource_type) AS resources_deleted,
    count(*) FILTER (sensitivity_level = 'Highly Confidential') AS confidential_deletes,
    count(*) FILTER (is_after_hours) AS after_hours_deletes,
    max(timestamp) AS last_delete_event,
    round(avg(rule_score)::DECIMAL(18, 10), 2)::DOUBLE AS avg_risk_score
FROM {roster_events} WHERE action = 'DELETE'
GROUP BY ALL ORDER BY delete_count DESC, confidential_deletes DESC, employee_id
