SELECT
    department,
    count(*) AS total_events,
    avg(rule_score) AS avg_risk_score,
    count(*) FILTER (rule_score >= 60) AS high_risk_events,
    coalesce(sum(mb), 0)::DOUBLE AS total_downloads
FROM {events} WHERE department IS NOT NULL GROUP BY ALL
