SELECT
    date,
    count(DISTINCT employee_id) AS active_users,
    count(*) AS total_events,
    count(*) FILTER (rule_score >= 60) AS high_risk_events,
    round(avg(rule_score)::DECIMAL(18, 10), 2)::DOUBLE AS avg_risk_score,
    round(sum(mb), 2)::DOUBLE AS total_mb_downloaded
FROM {events} GROUP BY ALL ORDER BY date DESC NULLS LAST LIMIT 30
