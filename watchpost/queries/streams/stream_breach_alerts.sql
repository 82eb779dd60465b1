WITH attempts AS (SELECT * FROM {feed_events} WHERE is_timely)
SELECT * FROM {breach_columns}
