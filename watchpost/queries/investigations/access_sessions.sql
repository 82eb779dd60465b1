WITH chained AS {events}
SELECT * FROM {session_columns}
