WITH levels AS (
    SELECT
        sensitivity_level,
        count(*) AS event_count,
        100 * count(*) / sum(count(*)) OVER () AS pct_of_events,
        list_position(
            ['Highly Confidential', 'Confidential', 'Internal', 'Public'], sensitivity_level
        ) AS severity
    FROM access_logs GROUP BY sensitivity_level
)
SELECT * EXCLUDE (severity),
    if(severity > 0, sum(pct_of_events) OVER (ORDER BY severity), NULL) AS cumulative_pct
FROM levels
