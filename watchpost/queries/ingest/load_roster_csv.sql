SELECT
    line_id, exported_on, f[1] AS employee_id, f[2] AS full_name, f[3] AS email,
    f[4] AS department, f[5] AS role, try_cast(f[6] AS DATE) AS hire_date, f[7] AS manager_id,
    f[8] AS employment_status
FROM roster_lines, LATERAL {csv_fields}
WHERE len(f) = 8 AND f[1] != 'employee_id'
    AND try_cast(f[6] AS DATE)::VARCHAR IS NOT DISTINCT FROM f[6]
