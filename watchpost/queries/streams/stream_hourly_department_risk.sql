SELECT
    date_trunc('hour', timestamp) AS hour_start, department,
    count(*) AS total_events,
    count(*) FILTER (rule_score >= 60) AS high_risk_events,
    avg(rule_score) AS avg_risk_score,
    coalesce(sum(mb), 0)::DOUBLE AS total_mb
FROM {feed_events} WHERE is_timely GROUP BY ALL
