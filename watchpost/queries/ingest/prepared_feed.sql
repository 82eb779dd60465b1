-- Each event of the feed once, as a log row with its time of receipt.
SELECT DISTINCT ON (log_id)
    log_id, employee_id, department, timestamp,
    timestamp::DATE AS date,
    hour(timestamp)::INT AS hour,
    dayname(timestamp) AS day_of_week,
    isodow(timestamp) > 5 AS is_weekend,
    hour(timestamp) NOT BETWEEN 9 AND 17 AS is_after_hours,
    resource_type, sensitivity_level, action, location,
    CASE
        WHEN action IN ('DOWNLOAD', 'COPY', 'SHARE')
        THEN round_even((TRY_CAST(size_mb::VARCHAR AS DECIMAL(34, 18)) * 100)::DOUBLE, 0) / 100
        ELSE 0
    END AS download_size_mb,
    session_duration_min, access_failed, ip_address, device_type,
    coalesce(location = 'VPN', FALSE) AS vpn_used,
    received_at
FROM access_feed
LEFT JOIN employees USING (employee_id)
LEFT JOIN resource_catalog USING (resource_type)
