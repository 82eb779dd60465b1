SELECT
    line_id, f[1] AS log_id, f[2] AS employee_id, f[3] AS department,
    try_cast(f[4] AS TIMESTAMP) AS timestamp, try_cast(f[5] AS DATE) AS date,
    try_cast(f[6] AS INT) AS hour, f[7] AS day_of_week, lower(f[8]) = 'true' AS is_weekend,
    lower(f[9]) = 'true' AS is_after_hours, f[10] AS resource_type, f[11] AS sensitivity_level,
    f[12] AS action, f[13] AS location, try_cast(f[14] AS DOUBLE) AS download_size_mb,
    try_cast(f[15] AS INT) AS session_duration_min, lower(f[16]) = 'true' AS access_failed,
    f[17] AS ip_address, f[18] AS device_type, lower(f[19]) = 'true' AS vpn_used
FROM access_log_lines, LATERAL {csv_fields}
WHERE len(f) = 19 AND f[1] != 'log_id'
    AND strftime(try_cast(f[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[4]
    AND try_cast(f[5] AS DATE)::VARCHAR IS NOT DISTINCT FROM f[5]
    AND regexp_full_match(coalesce(f[14], '0'), '-?\d+(\.\d+)?')
    AND list_bool_and([
        n IS NULL OR (regexp_full_match(n, '-?\d+') AND try_cast(n AS INT) IS NOT NULL)
        FOR n IN [f[6], f[15]]
    ])
    AND list_bool_and([
        b IS NULL OR lower(b) IN ('true', 'false') FOR b IN [f[8], f[9], f[16], f[19]]
    ])
