SELECT
    employee_id, full_name, department, location,
    count(*) AS event_count,
    round(avg(rule_score)::DECIMAL(18, 10), 2)::DOUBLE AS avg_risk_score,
    sum(mb)::DOUBLE AS total_mb,
    count(DISTINCT ip_address) AS distinct_ips,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen
FROM {roster_events} WHERE location IN ('Foreign_IP', 'Proxy', 'Unknown')
GROUP BY ALL ORDER BY event_count DESC, employee_id, location LIMIT 30
