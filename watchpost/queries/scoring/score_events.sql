SELECT access_logs.*, rule_score FROM access_logs, LATERAL {rule_points}
