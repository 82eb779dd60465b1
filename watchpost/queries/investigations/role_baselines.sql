SELECT
    employee_id, role,
    count(*) OVER peers AS peer_count,
    avg(total_download_mb) OVER peers AS role_download_mb,
    avg(after_hours_pct) OVER peers AS role_after_hours_pct,
    avg(avg_rule_score) OVER peers AS role_rule_score,
    coalesce((total_download_mb - role_download_mb)
        / nullif(stddev_pop(total_download_mb) OVER peers, 0), 0) AS download_z,
    coalesce((after_hours_pct - role_after_hours_pct)
        / nullif(stddev_pop(after_hours_pct) OVER peers, 0), 0) AS after_hours_z,
    coalesce((avg_rule_score - role_rule_score)
        / nullif(stddev_pop(avg_rule_score) OVER peers, 0), 0) AS rule_score_z
FROM {employee_profiles} JOIN employees USING (employee_id) WHERE role IS NOT NULL
WINDOW peers AS (PARTITION BY role)
