-- uses: typed_players
-- open: player_id
SELECT competition_id, team, jersey_no, player, position_name,
       appearances, substitutions, goals, penalties, yellow_cards, red_cards
FROM typed_players
