SELECT
    strftime(date, '%Y-%m') AS month,
    count(*) AS total_events,
    count(*) FILTER (rule_score >= 60) AS high_risk_events,
    avg(rule_score) AS avg_risk_score,
    coalesce(sum(mb), 0)::DOUBLE AS total_downloads
FROM {events} WHERE date IS NOT NULL GROUP BY ALL
