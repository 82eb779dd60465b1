WITH chained AS (SELECT * FROM {feed_events} WHERE is_timely)
SELECT * FROM {session_columns}
