-- uses: published_drops, match_lines, seasoned
SELECT competition_id, drop_date, date_key, match_date, home_team, away_team, home_goals, away_goals
FROM match_lines
JOIN published_drops USING (competition_id, drop_date)
JOIN seasoned USING (competition_id)
WHERE accepted
