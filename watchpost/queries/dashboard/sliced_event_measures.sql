WITH slicers AS (
    SELECT *, coalesce(len(departments), 0) = 0 AS any_department,
        coalesce(name_contains, '') = '' AS any_name
    FROM slicer_states WHERE coalesce(len(risk_levels), 0) = 0
), people AS (
    SELECT slicer_id, employee_id
    FROM slicers JOIN employees ON (any_department OR list_contains(departments, department))
        AND (any_name OR contains(lower(full_name), lower(name_contains)))
), passing AS (
    SELECT slicers.slicer_id, events.*
    FROM slicers
    JOIN {events} AS events ON timestamp::DATE
        BETWEEN coalesce(date_from, '-infinity') AND coalesce(date_to, 'infinity')
    LEFT JOIN people USING (slicer_id, employee_id)
    WHERE (any_department AND any_name) OR people.employee_id IS NOT NULL
)
SELECT
    slicer_id,
    (SELECT count(*) FROM people WHERE people.slicer_id = slicers.slicer_id) AS total_employees,
    count(log_id) AS total_access_events,
    count(*) FILTER (rule_score >= 60) AS high_risk_events,
    avg(rule_score) AS avg_risk_score,
    count(*) FILTER (is_after_hours) / count(*) AS after_hours_rate,
    sum(mb)::DOUBLE AS total_downloads_mb
FROM slicers LEFT JOIN passing USING (slicer_id) GROUP BY slicer_id
