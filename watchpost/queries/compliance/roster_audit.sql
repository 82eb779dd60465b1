WITH verdicts AS (
    SELECT
        employee_id,
        full_name || email || department || role || hire_date || employment_status IS NULL
            AS missing_value,
        department NOT IN ('Finance', 'Engineering', 'HR', 'Sales', 'Legal', 'Operations', 'IT')
            AS unlisted_department,
        employment_status NOT IN ('Active', 'On_Leave', 'Terminating') AS unlisted_status,
        length(full_name) > 100 OR length(email) > 150 OR length(role) > 80 AS too_long,
        manager_id NOT IN (SELECT employee_id FROM employees) AS unknown_manager,
        manager_id = employee_id AS own_manager,
        EXISTS (
            SELECT 1 FROM access_logs
            WHERE access_logs.employee_id = employees.employee_id AND timestamp::DATE < hire_date
        ) AS access_before_hire
    FROM employees
)
SELECT employee_id, problem
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE employee_id) INTO NAME problem VALUE applies)
WHERE applies
