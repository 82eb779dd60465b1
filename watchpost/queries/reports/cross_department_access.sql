WITH watched (department, resources) AS (
    VALUES
        ('Finance', ['HR_Database', 'Employee_Records', 'Salary_Data']),
        ('Engineering', ['Financial_Report', 'Merger_Document']),
        ('Sales', ['HR_Database', 'Security_Config', 'Salary_Data']),
        ('Operations', ['HR_Database', 'Legal_Document', 'Salary_Data'])
)
SELECT
    employee_id, full_name, department AS employee_dept, resource_type,
    count(*) AS access_count,
    round(avg(rule_score)::DECIMAL(18, 10), 2)::DOUBLE AS avg_risk_score,
    sum(mb)::DOUBLE AS total_mb
FROM {roster_events} JOIN watched USING (department)
WHERE list_contains(resources, resource_type)
GROUP BY ALL ORDER BY avg_risk_score DESC, employee_id, resource_type
