-- The players with at least five appearances, and their scoring rate.
-- uses: player_totals
SELECT *, goals / appearances AS rate FROM player_totals WHERE appearances >= 5
