WITH events AS {events}, hits AS (
    SELECT 'geo_block' AS control_name, * FROM events WHERE location = 'Foreign_IP'
    UNION ALL
    SELECT 'large_transfer', * FROM events WHERE mb > 500
    UNION ALL
    SELECT 'second_factor', * FROM events
    WHERE is_after_hours AND sensitivity_level = 'Highly Confidential'
)
SELECT
    control_name, department, count(*) AS hit_events, count(DISTINCT employee_id) AS employees,
    coalesce(sum(mb), 0)::DOUBLE AS total_mb
FROM hits GROUP BY ALL
