SELECT
    department,
    count(*) AS total_events,
    count(*) FILTER (is_after_hours) AS after_hours_events,
    round((100 * after_hours_events / total_events)::DECIMAL(18, 10), 1)::DOUBLE AS after_hours_pct,
    round(avg(rule_score)::DECIMAL(18, 10), 2)::DOUBLE AS avg_risk_score
FROM {events} GROUP BY department ORDER BY after_hours_pct DESC, department
