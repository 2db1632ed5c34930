-- uses: typed_players
SELECT position_name, goals / appearances AS rate FROM typed_players WHERE appearances >= 5
