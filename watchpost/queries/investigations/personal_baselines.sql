WITH days AS (
    SELECT
        employee_id,
        timestamp::DATE AS event_date,
        sum(rule_score)::BIGINT AS risk_points,
        coalesce(sum(mb), 0)::DOUBLE AS total_mb,
        list_distinct(list(resource_type)) AS resources,
        list_distinct(list(ip_address)) AS addresses
    FROM {events} WHERE employee_id IS NOT NULL GROUP BY ALL
),
baselines AS (
    SELECT
        today.employee_id,
        today.event_date,
        count(past.event_date) AS baseline_days,
        avg(past.risk_points) AS baseline_points,
        avg(past.total_mb) AS baseline_mb,
        if(count(DISTINCT past.risk_points) > 1, stddev_pop(past.risk_points), NULL) AS spread,
        flatten(list(coalesce(past.resources, []))) AS known_resources,
        flatten(list(coalesce(past.addresses, []))) AS known_addresses
    FROM days AS today
    LEFT JOIN days AS past
        ON past.employee_id = today.employee_id
        AND today.event_date - past.event_date BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT
    employee_id, event_date, risk_points, total_mb, baseline_days, baseline_points, baseline_mb,
    (risk_points - baseline_points) / spread AS points_z,
    len(resources) - len(list_intersect(resources, known_resources)) AS new_resources,
    len(addresses) - len(list_intersect(addresses, known_addresses)) AS new_addresses
FROM days JOIN baselines USING (employee_id, event_date)
