WITH events AS {events}, outputs (output_name, row_count, events, mb) AS (
    SELECT 'employee_risk_scores', (SELECT count(*) FROM employees), count(*), sum(mb)
    FROM events SEMI JOIN employees USING (employee_id)
    UNION ALL
    SELECT 'access_logs_enriched', count(*), count(*), sum(mb) FROM events
    UNION ALL
    SELECT 'monthly_trend', count(DISTINCT date_trunc('month', date)), count(*), sum(mb)
    FROM events WHERE date IS NOT NULL
    UNION ALL
    SELECT 'department_summary', count(DISTINCT department), count(*), sum(mb)
    FROM events WHERE department IS NOT NULL
)
SELECT * EXCLUDE (mb), coalesce(mb, 0)::DOUBLE AS total_mb FROM outputs
