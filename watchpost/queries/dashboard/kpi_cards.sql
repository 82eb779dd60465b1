SELECT
    (SELECT count(*) FROM employees) AS total_employees,
    count(*) AS total_access_events,
    count(*) FILTER (rule_score >= 60) AS high_risk_events,
    avg(rule_score) AS avg_risk_score
FROM {events}
