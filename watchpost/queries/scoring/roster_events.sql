-- The scored events of roster employees, with the roster's department.
SELECT events.* EXCLUDE (department), employees.* EXCLUDE (employee_id)
FROM {events} AS events JOIN employees USING (employee_id)
