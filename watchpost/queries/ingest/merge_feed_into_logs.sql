SELECT DISTINCT *, 'kept' AS origin FROM access_logs ANTI JOIN access_feed USING (log_id)
UNION ALL
SELECT *, if(log_id IN (SELECT log_id FROM access_logs), 'corrected', 'added')
FROM {prepare_access_logs}
