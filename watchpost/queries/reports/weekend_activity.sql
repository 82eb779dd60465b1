SELECT
    employee_id, full_name, department,
    count(*) AS weekend_events,
    round(sum(mb), 2)::DOUBLE AS weekend_downloads_mb,
    round(avg(rule_score)::DECIMAL(18, 10), 2)::DOUBLE AS avg_risk_score,
    count(*) FILTER (sensitivity_level = 'Highly Confidential') AS highly_conf_accesses
FROM {roster_events} WHERE is_weekend
GROUP BY ALL HAVING weekend_events > 5 ORDER BY weekend_downloads_mb DESC, employee_id
