-- Profiles over the scored events that the enclosing query names "profiled".
SELECT
    employee_id,
    count(*) AS total_events,
    count(*) FILTER (is_after_hours) AS after_hours_events,
    count(*) FILTER (is_weekend) AS weekend_events,
    count(*) FILTER (access_failed) AS failed_attempts,
    coalesce(sum(mb), 0)::DOUBLE AS total_download_mb,
    max(mb)::DOUBLE AS max_single_download_mb,
    count(*) FILTER (sensitivity_level = 'Highly Confidential') AS highly_conf_accesses,
    count(*) FILTER (location = 'Foreign_IP') AS foreign_ip_events,
    count(*) FILTER (location = 'Proxy') AS proxy_events,
    count(*) FILTER (action = 'DELETE') AS delete_events,
    count(*) FILTER (action = 'SHARE') AS share_events,
    count(DISTINCT resource_type) AS unique_resources,
    avg(rule_score) AS avg_rule_score,
    max(rule_score) AS max_rule_score,
    sum(rule_score)::BIGINT AS sum_rule_score,
    after_hours_events / total_events AS after_hours_pct,
    failed_attempts / total_events AS failed_pct,
    highly_conf_accesses / total_events AS high_sens_pct
FROM profiled WHERE employee_id IS NOT NULL GROUP BY employee_id
