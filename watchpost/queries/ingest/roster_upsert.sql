WITH winners AS (
    SELECT * EXCLUDE (line_id, exported_on), exported_on FROM {load_roster_csv}
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY exported_on DESC, line_id DESC) = 1
), unchanged AS (
    SELECT * EXCLUDE (exported_on) FROM winners INTERSECT SELECT * FROM employees
)
SELECT *, CASE
    WHEN employee_id IN (SELECT employee_id FROM unchanged) THEN 'unchanged'
    WHEN employee_id IN (SELECT employee_id FROM employees) THEN 'updated' ELSE 'inserted'
END AS outcome
FROM winners
UNION ALL
SELECT *, NULL, 'unchanged' FROM employees ANTI JOIN winners USING (employee_id)
