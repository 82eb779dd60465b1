WITH weeks AS (
    SELECT
        strftime(timestamp, '%Y-W%W') AS week,
        round(avg(rule_score)::DECIMAL(18, 10), 2) AS score,
        count(*) AS total_events,
        count(*) FILTER (rule_score >= 60) AS high_risk_events
    FROM {events} GROUP BY ALL
)
SELECT
    this.week, this.score::DOUBLE AS avg_risk_score, this.total_events, this.high_risk_events,
    (this.score - earlier.score)::DOUBLE AS risk_change_wow,
    round((100 * risk_change_wow / nullif(earlier.score, 0))::DECIMAL(18, 10), 1)::DOUBLE
        AS risk_pct_change
FROM weeks AS this ASOF LEFT JOIN weeks AS earlier ON this.week > earlier.week
ORDER BY this.week
