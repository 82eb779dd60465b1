SELECT
    employee_id, full_name, department,
    timestamp::DATE AS event_date,
    count(*) AS share_copy_events,
    sum(mb)::DOUBLE AS total_mb,
    count(DISTINCT resource_type) AS unique_resources,
    max(rule_score) AS max_risk_score
FROM {roster_events} WHERE action IN ('SHARE', 'COPY')
GROUP BY ALL HAVING count(*) >= 3 ORDER BY share_copy_events DESC, employee_id, event_date
