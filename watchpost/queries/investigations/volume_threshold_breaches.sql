WITH events AS (
    SELECT *, count(DISTINCT date_trunc('month', timestamp)) OVER () AS months FROM {events}
)
SELECT
    employee_id,
    sum(mb)::DOUBLE AS total_mb,
    sum(mb)::DOUBLE / months AS monthly_avg_mb,
    sum(mb) > 10000 AS over_total,
    sum(mb) > 500 * months AS over_monthly
FROM events WHERE employee_id IS NOT NULL
GROUP BY employee_id, months HAVING over_total OR over_monthly
