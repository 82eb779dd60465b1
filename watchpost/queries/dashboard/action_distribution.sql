SELECT action, count(*) AS event_count, 100 * count(*) / sum(count(*)) OVER () AS pct_of_events
FROM access_logs GROUP BY action
