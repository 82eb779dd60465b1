WITH teams AS (
    SELECT
        manager_id,
        count(*) AS team_size,
        if(count(DISTINCT [risk_level]) = 1, first(risk_level), NULL) AS team_level,
        if(count(DISTINCT [final_risk_score]) = 1, first(final_risk_score), NULL) AS team_score
    FROM {employee_risk_scores} GROUP BY manager_id
), palette (team_level, color, badge_background, badge_text) AS (
    VALUES
        ('Critical', '#E24B4A', '#FCEBEB', '#A32D2D'),
        ('High', '#EF9F27', '#FAEEDA', '#854F0B'),
        ('Medium', '#639922', '#EAF3DE', '#3B6D11'),
        ('Low', '#378ADD', '#E6F1FB', '#185FA5')
)
SELECT
    teams.*, coalesce(color, '#888780') AS level_color, badge_background, badge_text,
    CASE
        WHEN team_score >= 70 THEN '#E24B4A' WHEN team_score >= 50 THEN '#EF9F27'
        WHEN team_score >= 30 THEN '#639922' ELSE '#378ADD'
    END AS score_color
FROM teams LEFT JOIN palette USING (team_level)
