-- Every employee with each roster employee on their chain of managers, starting with themselves.
WITH RECURSIVE walks AS (
    SELECT employee_id, employee_id AS reached, manager_id AS next, [employee_id] AS path
    FROM employees
    UNION ALL
    SELECT walks.employee_id, above.employee_id, above.manager_id, path || [above.employee_id]
    FROM walks JOIN employees AS above ON next = above.employee_id
    WHERE NOT list_contains(path, next)
)
SELECT * FROM walks
