-- uses: valid_players, seasoned
-- open: league_key, team_key, player_key, position_key
SELECT competition_id, date_key, team, player, jersey_no, position_name, goals, appearances
FROM valid_players JOIN seasoned USING (competition_id)
