WITH levels AS (
    SELECT
        risk_level,
        count(DISTINCT employee_id) AS employees,
        count(*) FILTER (location = 'Foreign_IP') AS foreign_ip_events,
        coalesce(sum(mb), 0) AS mb
    FROM {events} LEFT JOIN {account_scores} USING (employee_id) GROUP BY risk_level
)
SELECT
    * EXCLUDE (mb),
    foreign_ip_events / nullif(sum(foreign_ip_events) OVER (), 0) AS foreign_ip_share,
    mb::DOUBLE AS total_mb,
    mb::DOUBLE / nullif(sum(mb) OVER (), 0) AS mb_share
FROM levels
