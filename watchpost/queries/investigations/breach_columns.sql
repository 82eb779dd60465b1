-- Transfers after failures among the events that the enclosing query names "attempts".
SELECT
    transfer.log_id, employee_id, transfer.timestamp, transfer.resource_type, transfer.action,
    transfer.ip_address, count(*) AS prior_failures, min(failure.timestamp) AS first_failure,
    max(failure.timestamp) AS last_failure
FROM attempts AS transfer JOIN attempts AS failure USING (employee_id)
WHERE transfer.action IN ('DOWNLOAD', 'COPY', 'SHARE') AND NOT transfer.access_failed
    AND failure.access_failed AND failure.timestamp < transfer.timestamp
    AND failure.timestamp >= transfer.timestamp - INTERVAL 30 MINUTES
GROUP BY ALL HAVING prior_failures >= 3
