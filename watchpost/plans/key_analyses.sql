-- Six analyses to start from, in Spark SQL; run them with `watchpost script`.
-- Sizes are added as decimals, so that totals are exact and NaN is skipped.

-- The riskiest employees.
SELECT
    employee_id, full_name, department, role, employment_status, final_risk_score, risk_level,
    anomaly_score, total_events,
    round(total_download_mb, 2) AS total_download_mb,
    round(round(after_hours_pct, 3) * 100, 1) AS after_hours_pct,
    foreign_ip_events, is_anomaly
FROM employee_risk_scores
ORDER BY final_risk_score DESC, employee_id
LIMIT 20;

-- Everybody whom the model flags.
SELECT
    employee_id, full_name, department, role, anomaly_score, final_risk_score, risk_level,
    total_download_mb, foreign_ip_events, after_hours_pct, failed_pct
FROM employee_risk_scores
WHERE is_anomaly
ORDER BY anomaly_score DESC, employee_id;

-- Who moved the most data.
WITH transfers AS (
    SELECT *, try_cast(download_size_mb AS DECIMAL(38, 9)) AS mb
    FROM access_logs_enriched
    WHERE action IN ('DOWNLOAD', 'COPY', 'SHARE') AND nanvl(download_size_mb, 0D) > 0
),
volumes AS (
    SELECT
        employee_id,
        count(*) AS download_events,
        double(round(sum(mb), 2)) AS total_mb,
        round(max(download_size_mb), 2) AS max_single_mb,
        double(round(avg(mb), 2)) AS avg_mb_per_event,
        count_if(sensitivity_level = 'Highly Confidential') AS confidential_downloads
    FROM transfers
    GROUP BY employee_id
)
SELECT
    employee_id, full_name, department, employment_status, download_events, total_mb,
    max_single_mb, avg_mb_per_event, confidential_downloads
FROM volumes JOIN employees USING (employee_id)
ORDER BY total_mb DESC, employee_id
LIMIT 20;

-- The riskiest handling of the most sensitive data. No employee can have more than 50 of the 50.
WITH handled AS (
    SELECT
        * EXCEPT (department),
        row_number() OVER (
            PARTITION BY employee_id ORDER BY rule_score DESC, timestamp DESC, log_id
        ) AS place
    FROM access_logs_enriched
    WHERE sensitivity_level = 'Highly Confidential'
        AND action IN ('DOWNLOAD', 'COPY', 'SHARE', 'DELETE')
)
SELECT
    log_id, timestamp, employee_id, full_name, department, role, resource_type, action, location,
    is_after_hours, download_size_mb, rule_score, risk_level
FROM handled JOIN employees USING (employee_id)
WHERE place <= 50
ORDER BY rule_score DESC, timestamp DESC, log_id
LIMIT 50;

-- Month by month.
SELECT
    date_format(CAST(timestamp AS DATE), 'yyyy-MM') AS month,
    count(*) AS total_events,
    count_if(rule_score >= 60) AS high_risk_events,
    round(avg(rule_score), 2) AS avg_risk_score,
    double(round(sum(try_cast(download_size_mb AS DECIMAL(38, 9))), 2)) AS total_downloads_mb,
    count(DISTINCT employee_id) AS active_employees,
    count_if(access_failed) AS failed_attempts
FROM access_logs_enriched
GROUP BY month
ORDER BY month;

-- Large transfers of confidential data outside working hours.
SELECT
    log_id, timestamp, employee_id, full_name, employees.department, resource_type, action,
    location, round(download_size_mb, 2) AS download_mb, rule_score
FROM access_logs_enriched JOIN employees USING (employee_id)
WHERE is_after_hours
    AND sensitivity_level IN ('Highly Confidential', 'Confidential')
    AND action IN ('DOWNLOAD', 'COPY', 'SHARE')
    AND nanvl(download_size_mb, 0D) > 50
ORDER BY rule_score DESC, download_size_mb DESC, log_id;
