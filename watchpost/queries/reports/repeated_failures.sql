SELECT
    employee_id, full_name, department,
    count(*) AS failed_attempts,
    count(DISTINCT timestamp::DATE) AS days_with_failures,
    count(DISTINCT ip_address) AS distinct_ips,
    count(DISTINCT resource_type) AS resources_attempted,
    max(timestamp) AS last_failure
FROM {roster_events} WHERE access_failed
GROUP BY ALL HAVING count(*) >= 3 ORDER BY failed_attempts DESC, employee_id
