WITH attempts AS (SELECT DISTINCT * FROM access_logs)
SELECT * FROM {breach_columns}
