WITH counts AS (
    SELECT
        count(*) - (SELECT count(*) FROM access_logs WHERE COLUMNS(*) IS NOT NULL) AS missing_value,
        count(*) - count(DISTINCT log_id) AS repeated_log_id,
        count(logs.employee_id) - count(employees.employee_id) AS unknown_employee,
        count(*) FILTER (logs.department != employees.department) AS department_mismatch,
        count(*) FILTER (
            date != timestamp::DATE OR hour != hour(timestamp) OR day_of_week != dayname(timestamp)
            OR is_weekend != (isodow(timestamp) > 5)
            OR is_after_hours = (hour(timestamp) BETWEEN 9 AND 17)
        ) AS calendar_mismatch,
        count(logs.resource_type) - count(listed.resource_type) AS unknown_resource,
        count(*) FILTER (logs.sensitivity_level != listed.sensitivity_level)
            AS sensitivity_mismatch,
        count(*) FILTER (
            (sensitivity_points = 0 AND logs.sensitivity_level IS NOT NULL)
            OR (action_points = 0 AND action IS NOT NULL)
            OR (location_points = 0 AND location != 'Office')
        ) AS unlisted_value,
        count(*) FILTER (vpn_used != (location = 'VPN')) AS vpn_mismatch,
        count(*) FILTER (
            mb < 0 OR isnan(download_size_mb)
            OR (mb > 0 AND action NOT IN ('DOWNLOAD', 'COPY', 'SHARE'))
        ) AS bad_size,
        count(*) FILTER (session_duration_min < 1) AS short_session
    FROM {events} AS logs
    LEFT JOIN employees USING (employee_id)
    LEFT JOIN resource_catalog AS listed USING (resource_type)
)
UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE violations
