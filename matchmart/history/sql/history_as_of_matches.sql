-- uses: versions_on_match_day
SELECT match_id,
       h.team_key AS home_key, h.pts AS home_pts, h.pos AS home_pos,
       h.current_pts AS home_current_pts,
       a.team_key AS away_key, a.pts AS away_pts, a.pos AS away_pos,
       a.current_pts AS away_current_pts
FROM match_results
LEFT JOIN (FROM versions_on_match_day WHERE venue = 'home') h USING (match_id)
LEFT JOIN (FROM versions_on_match_day WHERE venue = 'away') a USING (match_id)
