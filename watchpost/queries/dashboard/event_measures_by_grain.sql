WITH measured AS (
    SELECT events.*, struct_pack(
        grain,
        department := if(grain LIKE 'department%', employees.department, NULL),
        month := if(grain LIKE '%month', strftime(timestamp, '%Y-%m'), NULL)
    ) AS cell
    FROM (
        SELECT *, unnest(['all', 'department', 'month', 'department_month']) AS grain FROM {events}
    ) AS events LEFT JOIN employees USING (employee_id)
)
SELECT unnest(cell), * EXCLUDE (cell) FROM {event_measures}
