SELECT
    employee_id, full_name, department, location,
    sum(mb)::DOUBLE AS total_mb,
    (row_number() OVER (ORDER BY sum(mb) DESC, employee_id, location))::INT AS volume_rank,
    coalesce(location IN ('Foreign_IP', 'Proxy'), FALSE) AS is_flagged
FROM {roster_events} GROUP BY employee_id, full_name, department, location
ORDER BY volume_rank LIMIT 20
