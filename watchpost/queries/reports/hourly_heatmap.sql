SELECT
    hour, day_of_week,
    count(*) AS event_count,
    round(avg(rule_score)::DECIMAL(18, 10), 2)::DOUBLE AS avg_risk_score,
    count(*) FILTER (rule_score >= 60) AS high_risk_count
FROM {events} GROUP BY hour, day_of_week
ORDER BY hour, list_position(
    ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], day_of_week
), day_of_week
