SELECT logs.*, rule_score FROM {prepare_access_logs} AS logs, LATERAL {rule_points}
