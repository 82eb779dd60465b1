WITH risk AS {employee_risk_scores}, measured AS (
    SELECT events.*, risk_level AS cell FROM risk LEFT JOIN {events} AS events USING (employee_id)
), people AS (
    SELECT
        risk_level,
        count(*) AS total_employees,
        count(*) FILTER (risk_level = 'Critical') AS critical_employees,
        count(*) FILTER (risk_level IN ('Critical', 'High')) AS high_risk_employees,
        count(*) FILTER (is_anomaly) AS anomalies_detected
    FROM risk GROUP BY risk_level
)
SELECT * EXCLUDE (cell) FROM people JOIN {event_measures} ON risk_level IS NOT DISTINCT FROM cell
