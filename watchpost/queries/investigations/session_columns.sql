-- Sessions over the scored events that the enclosing query names "chained".
WITH marked AS (
    SELECT *, timestamp - lag(timestamp) OVER history > INTERVAL 30 MINUTES AS opens
    FROM chained WHERE employee_id IS NOT NULL
    WINDOW history AS (PARTITION BY employee_id ORDER BY timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY employee_id ORDER BY timestamp) AS number
    FROM marked
)
SELECT
    employee_id,
    min(timestamp) AS session_start,
    max(timestamp) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (access_failed) AS failed_attempts,
    coalesce(sum(mb), 0)::DOUBLE AS total_mb,
    max(rule_score) AS max_rule_score
FROM numbered GROUP BY employee_id, number
