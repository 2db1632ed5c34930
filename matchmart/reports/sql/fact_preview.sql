-- uses: valid_matches
SELECT match_id, competition_id, match_date, home_team, away_team, home_goals, away_goals
FROM valid_matches ORDER BY match_id LIMIT 5
