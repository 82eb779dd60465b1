WITH labels AS (
    SELECT employee_id, bool_or(confirmed) AS label FROM incident_cases GROUP BY employee_id
), ranked AS (
    SELECT
        label, count(*) OVER (ORDER BY raw_score) AS at_or_below, count(*) OVER () AS profiles,
        unnest(range(1, 21))::INT AS contamination_pct
    FROM forest_scores LEFT JOIN labels USING (employee_id)
), verdicts AS (
    SELECT *, (at_or_below - 1) * 100 < contamination_pct * (profiles - 1) AS is_flagged FROM ranked
)
SELECT
    contamination_pct,
    count(*) FILTER (label) AS positives,
    count(*) FILTER (NOT label) AS negatives,
    count(*) FILTER (is_flagged) AS flagged,
    count(*) FILTER (is_flagged AND label) AS true_positives,
    count(*) FILTER (is_flagged AND NOT label) AS false_positives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(positives, 0) AS recall_rate
FROM (SELECT unnest(range(1, 21))::INT AS contamination_pct)
LEFT JOIN verdicts USING (contamination_pct) GROUP BY contamination_pct
