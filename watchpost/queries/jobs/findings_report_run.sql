SELECT
    (SELECT count(*) FROM employees) AS employees_monitored,
    (SELECT count(DISTINCT department) FROM employees) AS departments,
    count(*) AS total_events,
    min(timestamp::DATE) AS first_date,
    max(timestamp::DATE) AS last_date,
    count(DISTINCT resource_type) AS resource_types,
    sum(mb)::DOUBLE AS total_mb,
    avg(if(is_after_hours, 100, 0)) AS after_hours_pct,
    avg(if(is_weekend, 100, 0)) AS weekend_pct,
    avg(if(location = 'Office', 100, 0)) AS office_pct,
    avg(if(location IN ('Foreign_IP', 'Proxy', 'Unknown'), 100, 0)) AS suspicious_location_pct,
    avg(if(sensitivity_level IN ('Highly Confidential', 'Confidential'), 100, 0)) AS sensitive_pct
FROM {events}
