WITH slicers AS (
    SELECT *, coalesce(len(departments), 0) = 0 AS any_department,
        coalesce(len(risk_levels), 0) = 0 AS any_level, coalesce(name_contains, '') = '' AS any_name
    FROM slicer_states
), people AS (
    SELECT slicer_id, employee_id, risk_level, is_anomaly
    FROM slicers JOIN {employee_risk_scores}
        ON (any_department OR list_contains(departments, department))
        AND (any_level OR list_contains(risk_levels, risk_level))
        AND (any_name OR contains(lower(full_name), lower(name_contains)))
), passing AS (
    SELECT slicers.slicer_id, rule_score
    FROM slicers
    JOIN {events} AS events ON timestamp::DATE
        BETWEEN coalesce(date_from, '-infinity') AND coalesce(date_to, 'infinity')
    LEFT JOIN people USING (slicer_id, employee_id)
    WHERE (any_department AND any_level AND any_name) OR people.employee_id IS NOT NULL
)
SELECT
    slicer_id,
    count(employee_id) AS total_employees,
    count(*) FILTER (risk_level = 'Critical') AS critical_employees,
    count(*) FILTER (risk_level IN ('Critical', 'High')) AS high_risk_employees,
    count(*) FILTER (is_anomaly) AS anomalies_detected,
    count(rule_score) AS total_access_events,
    count(*) FILTER (rule_score >= 60) AS high_risk_events
FROM slicers LEFT JOIN (FROM people UNION ALL BY NAME FROM passing) USING (slicer_id)
GROUP BY slicer_id
