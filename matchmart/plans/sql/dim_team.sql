-- uses: latest_standings
-- open: team_key
SELECT competition_id, team AS team_name, pos, pld, w, d, l, gf, ga, gd, pts FROM latest_standings
