SELECT
    employee_id,
    timestamp::DATE AS event_date,
    count(*) AS fail_count,
    min(timestamp) AS window_start,
    max(timestamp) AS window_end,
    count(DISTINCT ip_address) AS distinct_ips,
    count(DISTINCT resource_type) AS distinct_resources
FROM access_logs WHERE access_failed
GROUP BY ALL HAVING count(*) >= 3 ORDER BY fail_count DESC, employee_id, event_date
