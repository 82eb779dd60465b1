WITH failures AS (
    SELECT * FROM access_logs WHERE access_failed
), ends AS (
    SELECT DISTINCT employee_id, timestamp AS window_end FROM failures
)
SELECT
    employee_id, count(*) AS fail_count, min(timestamp) AS window_start, window_end,
    count(DISTINCT ip_address) AS distinct_ips
FROM ends JOIN failures USING (employee_id)
WHERE timestamp BETWEEN window_end - INTERVAL 10 MINUTES AND window_end
GROUP BY employee_id, window_end HAVING fail_count >= 3
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY fail_count DESC, window_end) = 1
