WITH longest AS (
    SELECT *, list_position(path, next) AS entry FROM {manager_walks}
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY employee_id)
)
SELECT
    employee_id,
    CASE WHEN next IS NULL THEN 'top' WHEN entry IS NULL THEN 'broken' ELSE 'loop' END AS outcome,
    if(outcome = 'loop', list_min(path[entry:]), reached) AS end_id,
    (if(outcome = 'loop', entry, len(path)) - 1)::INT AS depth
FROM longest
