WITH RECURSIVE uses AS (
    SELECT DISTINCT employee_id, ip_address FROM access_logs
    WHERE location IN ('Foreign_IP', 'Proxy') AND employee_id IS NOT NULL AND ip_address != ''
), links AS (
    SELECT DISTINCT one.employee_id AS one, other.employee_id AS other
    FROM uses AS one JOIN uses AS other USING (ip_address)
), reachable AS (
    SELECT employee_id, employee_id AS origin FROM uses
    UNION
    SELECT other, origin FROM reachable JOIN links ON employee_id = one WHERE origin < other
), members AS (
    SELECT employee_id, min(origin) AS cluster_id FROM reachable GROUP BY employee_id
), clusters AS (
    SELECT
        cluster_id, count(DISTINCT employee_id) AS cluster_size,
        count(DISTINCT ip_address) AS cluster_addresses
    FROM members JOIN uses USING (employee_id) GROUP BY cluster_id
)
SELECT * FROM members JOIN clusters USING (cluster_id)
