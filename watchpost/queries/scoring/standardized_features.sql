WITH features AS (
    SELECT
        employee_id, total_events, after_hours_pct, failed_pct, total_download_mb,
        coalesce(max_single_download_mb, 0) AS max_single_download_mb, highly_conf_accesses,
        foreign_ip_events, proxy_events, delete_events, share_events, high_sens_pct,
        avg_rule_score, max_rule_score
    FROM {employee_profiles}
)
SELECT employee_id, coalesce(
    (COLUMNS(* EXCLUDE employee_id) - avg(COLUMNS(* EXCLUDE employee_id)) OVER ())
        / nullif(stddev_pop(COLUMNS(* EXCLUDE employee_id)) OVER (), 0),
    0
) AS "\0"
FROM features
