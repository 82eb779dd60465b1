WITH transfers AS (
    SELECT *, strftime(timestamp, '%Y-%m') AS month,
        sum(mb) OVER (PARTITION BY employee_id, month ORDER BY timestamp, log_id) AS running
    FROM {feed_events} WHERE is_timely AND employee_id IS NOT NULL AND mb > 0
)
SELECT
    employee_id, month, sum(mb)::DOUBLE AS total_mb, count(*) AS transfer_count,
    arg_min(log_id, running) FILTER (running > 500) AS crossing_log_id,
    min(timestamp) FILTER (running > 500) AS crossed_at
FROM transfers GROUP BY ALL HAVING sum(mb) > 500
