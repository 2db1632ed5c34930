-- uses: match_lines
-- open: match_id
WITH fixtures AS (
    SELECT competition_id, match_date, home_team, away_team,
           home_goals || ':' || away_goals AS new_score
    FROM match_lines
    WHERE accepted AND match_date IS NOT NULL AND home_team IS NOT NULL
      AND away_team IS NOT NULL AND home_goals IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY competition_id, match_date, home_team, away_team
                               ORDER BY drop_date DESC, line_no DESC) = 1
)
SELECT match_id AS old_id, competition_id, match_date, home_team, away_team,
       coalesce(new_score, score) AS score,
       CASE WHEN match_id IS NULL THEN 'inserted'
            WHEN new_score IS NOT NULL AND new_score IS DISTINCT FROM score THEN 'updated'
            ELSE 'kept' END AS action
FROM match_results FULL JOIN fixtures USING (competition_id, match_date, home_team, away_team)
