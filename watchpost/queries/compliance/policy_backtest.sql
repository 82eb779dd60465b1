WITH policies AS (
    SELECT policy_name, map(list([factor, factor_value]), list(points)) AS weights
    FROM policy_weights GROUP BY policy_name
), rescored AS (
    SELECT policy_name, department, rule_score, least(100, size_points
        + coalesce(weights[['sensitivity_level', sensitivity_level]], sensitivity_points)
        + coalesce(weights[['action', action]], action_points)
        + coalesce(weights[['location', location]], location_points)
        + if(is_after_hours, coalesce(weights[['flag', 'is_after_hours']], after_hours_points), 0)
        + if(is_weekend, coalesce(weights[['flag', 'is_weekend']], weekend_points), 0)
        + if(access_failed, coalesce(weights[['flag', 'access_failed']], failure_points), 0)
    ) AS score
    FROM (SELECT *, unnest((SELECT list(policies) FROM policies), max_depth := 2) FROM {events})
)
SELECT
    policy_name, department,
    count(*) AS total_events,
    avg(score) AS avg_score,
    count(*) FILTER (score >= 60) AS high_risk_events,
    count(*) FILTER (score >= 60 AND rule_score < 60) AS newly_high,
    count(*) FILTER (score < 60 AND rule_score >= 60) AS no_longer_high
FROM rescored GROUP BY ALL
