SELECT events.*, final_risk_score, risk_level, anomaly_score, is_anomaly
FROM {score_events} AS events LEFT JOIN {account_scores} USING (employee_id)
