WITH profiled AS (SELECT * FROM {merge_feed_into_logs}, LATERAL {rule_points})
SELECT * FROM {profile_columns}
