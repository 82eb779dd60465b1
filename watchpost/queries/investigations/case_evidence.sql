SELECT
    case_id, cases.employee_id,
    count(log_id) AS total_events,
    count(*) FILTER (rule_score >= 60) AS high_risk_events,
    count(*) FILTER (access_failed) AS failed_attempts,
    coalesce(sum(mb), 0)::DOUBLE AS total_mb,
    count(DISTINCT ip_address) AS distinct_ips,
    min(timestamp) AS first_event,
    max(timestamp) AS last_event
FROM incident_cases AS cases LEFT JOIN {events} AS events ON cases.employee_id = events.employee_id
    AND timestamp::DATE
        BETWEEN coalesce(period_start, '-infinity') AND coalesce(period_end, 'infinity')
GROUP BY ALL
