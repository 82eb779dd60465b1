SELECT
    count(DISTINCT employee_id) AS total_employees,
    count(*) AS total_access_events,
    count(*) FILTER (rule_score >= 60) AS high_risk_events,
    round(avg(rule_score)::DECIMAL(18, 10), 2)::DOUBLE AS avg_risk_score,
    sum(mb)::DOUBLE AS total_data_downloaded_mb,
    count(*) FILTER (access_failed) AS total_failed_attempts,
    count(*) FILTER (is_after_hours) AS after_hours_events
FROM {roster_events}
