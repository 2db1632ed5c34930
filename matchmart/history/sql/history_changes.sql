-- uses: latest_standings, base_versions
SELECT competition_id, team, team_key,
       b.pts AS old_pts, b.pos AS old_pos, s.pts AS new_pts, s.pos AS new_pos
FROM base_versions b JOIN latest_standings s USING (competition_id, team)
WHERE s.pts <> b.pts OR s.pos <> b.pos
