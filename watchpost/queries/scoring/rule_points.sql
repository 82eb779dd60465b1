-- The points of one event, from its columns in the enclosing query.
SELECT
    CASE sensitivity_level
        WHEN 'Highly Confidential' THEN 30 WHEN 'Confidential' THEN 20
        WHEN 'Internal' THEN 10 WHEN 'Public' THEN 2 ELSE 0
    END AS sensitivity_points,
    CASE action
        WHEN 'DELETE' THEN 25 WHEN 'SHARE' THEN 20 WHEN 'COPY' THEN 18 WHEN 'DOWNLOAD' THEN 15
        WHEN 'PRINT' THEN 12 WHEN 'EDIT' THEN 8 WHEN 'VIEW' THEN 3 ELSE 0
    END AS action_points,
    CASE location
        WHEN 'Foreign_IP' THEN 35 WHEN 'Proxy' THEN 28 WHEN 'Unknown' THEN 22
        WHEN 'Home' THEN 8 WHEN 'VPN' THEN 5 ELSE 0
    END AS location_points,
    if(is_after_hours, 20, 0) AS after_hours_points,
    if(is_weekend, 15, 0) AS weekend_points,
    if(access_failed, 10, 0) AS failure_points,
    CASE
        WHEN isnan(download_size_mb) THEN 0 WHEN download_size_mb > 100 THEN 25
        WHEN download_size_mb > 50 THEN 15 WHEN download_size_mb > 10 THEN 8 ELSE 0
    END AS size_points,
    sensitivity_points + action_points + location_points + after_hours_points
        + weekend_points + failure_points + size_points AS all_points,
    least(all_points, 100) AS rule_score,
    try_cast(download_size_mb AS DECIMAL(30, 8)) AS mb
