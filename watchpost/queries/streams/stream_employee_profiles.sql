WITH profiled AS {feed_events}
SELECT * FROM {profile_columns}
