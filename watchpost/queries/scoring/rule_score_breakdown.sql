WITH totals AS (
    SELECT
        employee_id,
        sum(sensitivity_points)::BIGINT AS sensitivity_points,
        sum(action_points)::BIGINT AS action_points,
        sum(location_points)::BIGINT AS location_points,
        sum(after_hours_points)::BIGINT AS after_hours_points,
        sum(weekend_points)::BIGINT AS weekend_points,
        sum(failure_points)::BIGINT AS failure_points,
        sum(size_points)::BIGINT AS size_points,
        sum(all_points - rule_score)::BIGINT AS capped_points,
        sum(rule_score)::BIGINT AS sum_rule_score
    FROM {events} WHERE employee_id IS NOT NULL GROUP BY employee_id
), listed AS (
    SELECT *, [
        sensitivity_points, action_points, location_points, after_hours_points,
        weekend_points, failure_points, size_points
    ] AS sums
    FROM totals
)
SELECT * EXCLUDE (sums), if(list_max(sums) > 0, [
    'sensitivity_points', 'action_points', 'location_points', 'after_hours_points',
    'weekend_points', 'failure_points', 'size_points'
][list_position(sums, list_max(sums))], NULL) AS top_factor
FROM listed
