WITH shares AS (
    SELECT
        department, employee_id,
        count(*) AS events,
        (sum(sum(rule_score)) OVER whole - sum(rule_score))
            / nullif(sum(count(*)) OVER whole - count(*), 0) AS mean_left
    FROM {events} GROUP BY department, employee_id WINDOW whole AS (PARTITION BY department)
), strongest AS (
    SELECT * FROM shares WHERE employee_id IS NOT NULL AND mean_left IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY department ORDER BY mean_left, employee_id) = 1
)
SELECT
    department, avg_risk_score, employee_id AS driver_id, events AS driver_events,
    mean_left AS avg_without_driver
FROM {department_summary} LEFT JOIN strongest USING (department)
