SELECT
    department,
    count(DISTINCT employee_id) AS employees,
    count(*) AS total_events,
    round(avg(rule_score)::DECIMAL(18, 10), 2)::DOUBLE AS avg_risk_score,
    count(*) FILTER (rule_score >= 60) AS high_risk_events,
    round(sum(mb), 2)::DOUBLE AS total_downloads_mb,
    count(*) FILTER (is_after_hours) AS after_hours_events,
    count(*) FILTER (location IN ('Foreign_IP', 'Proxy')) AS suspicious_location_events
FROM {events} GROUP BY ALL ORDER BY avg_risk_score DESC, department
