-- The event measures for each "cell" of the events that the enclosing query names "measured".
SELECT
    cell,
    count(log_id) AS total_access_events,
    count(*) FILTER (rule_score >= 60) AS high_risk_events,
    avg(rule_score) AS avg_risk_score,
    high_risk_events / greatest(total_access_events, 1) AS high_risk_rate,
    count(*) FILTER (is_after_hours) AS after_hours_events,
    after_hours_events / greatest(total_access_events, 1) AS after_hours_rate,
    count(*) FILTER (is_weekend) AS weekend_events,
    count(*) FILTER (access_failed) AS failed_access_attempts,
    count(*) FILTER (location IN ('Foreign_IP', 'Proxy', 'Unknown')) AS suspicious_location_events,
    sum(mb)::DOUBLE AS total_downloads_mb,
    (sum(mb) FILTER (location IN ('Foreign_IP', 'Proxy')))::DOUBLE AS high_risk_downloads_mb,
    coalesce(high_risk_downloads_mb / nullif(total_downloads_mb, 0), 0) AS exfiltration_risk_score,
    (sum(mb) FILTER (location IN ('Foreign_IP', 'Proxy', 'Unknown')))::DOUBLE
        AS exfiltration_risk_mb
FROM measured GROUP BY cell
