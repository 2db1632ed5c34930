-- uses: valid_matches, seasoned
-- open: league_key, home_team_key, away_team_key
SELECT match_id, competition_id, date_key, match_date, home_team, away_team, home_goals, away_goals
FROM valid_matches JOIN seasoned USING (competition_id)
