-- The log with each event's points, its rule score and its size as an exact decimal.
SELECT * FROM access_logs, LATERAL {rule_points}
