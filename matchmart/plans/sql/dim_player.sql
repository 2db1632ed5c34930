-- uses: typed_players
-- open: player_key
SELECT DISTINCT player AS player_name, jersey_no, position_name AS full_position_text
FROM typed_players WHERE player IS NOT NULL
