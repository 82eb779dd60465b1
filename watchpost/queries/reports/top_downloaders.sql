SELECT
    employee_id, full_name, department, employment_status,
    count(*) AS download_events,
    round(sum(mb), 2)::DOUBLE AS total_mb,
    round(max(mb), 2)::DOUBLE AS max_single_mb,
    round(avg(mb)::DECIMAL(30, 9), 2)::DOUBLE AS avg_mb_per_event,
    count(*) FILTER (sensitivity_level = 'Highly Confidential') AS confidential_downloads
FROM {roster_events} WHERE mb > 0 AND action IN ('DOWNLOAD', 'COPY', 'SHARE')
GROUP BY ALL ORDER BY total_mb DESC, employee_id LIMIT 20
