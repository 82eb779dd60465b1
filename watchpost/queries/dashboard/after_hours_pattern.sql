SELECT
    employee_id, full_name, department,
    count(*) AS total_events,
    count(*) FILTER (is_after_hours) AS after_hours_events,
    count(*) FILTER (is_after_hours) / count(*) AS after_hours_rate
FROM {roster_events} GROUP BY ALL
