SELECT
    employee_id, date AS event_date, count(*) AS fail_count, min(timestamp) AS window_start,
    max(timestamp) AS window_end, list(timestamp ORDER BY timestamp)[3] AS triggered_at,
    count(DISTINCT ip_address) AS distinct_ips, count(DISTINCT resource_type) AS distinct_resources
FROM {feed_events} WHERE is_timely AND access_failed AND employee_id IS NOT NULL
GROUP BY ALL HAVING fail_count >= 3
