-- uses: valid_players
SELECT competition_id, team, player, jersey_no, position_name, goals, appearances
FROM valid_players ORDER BY ALL LIMIT 5
