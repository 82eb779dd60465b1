WITH uses AS (
    SELECT
        date_trunc('month', timestamp) AS start, employee_id, resource_type, manager_id,
        employment_status, count(*) AS access_count, coalesce(sum(mb), 0)::DOUBLE AS total_mb,
        max(timestamp) AS last_access
    FROM {roster_events}
    WHERE sensitivity_level = 'Highly Confidential' AND resource_type IS NOT NULL
        AND access_failed IS NOT TRUE
    GROUP BY ALL
)
SELECT strftime(start, '%Y-%m') AS month, * EXCLUDE (start), NOT EXISTS (
    SELECT 1 FROM uses AS earlier
    WHERE earlier.employee_id = uses.employee_id AND earlier.resource_type = uses.resource_type
        AND earlier.start + INTERVAL 1 MONTH = uses.start
) AS is_new
FROM uses
