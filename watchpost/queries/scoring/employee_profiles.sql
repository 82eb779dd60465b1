WITH profiled AS {events}
SELECT * FROM {profile_columns}
