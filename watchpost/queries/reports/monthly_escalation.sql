SELECT
    strftime(timestamp, '%Y-%m') AS month,
    count(*) AS total_events,
    count(*) FILTER (rule_score >= 60) AS high_risk_events,
    round(avg(rule_score)::DECIMAL(18, 10), 2)::DOUBLE AS avg_risk_score,
    round(sum(mb), 2)::DOUBLE AS total_downloads_mb,
    count(DISTINCT employee_id) AS active_employees,
    count(*) FILTER (access_failed) AS failed_attempts
FROM {events} GROUP BY ALL ORDER BY month
