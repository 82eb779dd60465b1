SELECT
    risk_level,
    count(*) AS employee_count,
    round(avg(final_risk_score)::DECIMAL(18, 10), 2)::DOUBLE AS avg_score,
    round((100 * count(*) / (SELECT count(*) FROM employees))::DECIMAL(18, 10), 1)::DOUBLE
        AS pct_of_workforce
FROM {employee_risk_scores} GROUP BY risk_level ORDER BY avg_score DESC, risk_level
