-- uses: latest_standings, seasoned
-- open: team_key
SELECT t.*, start_date::VARCHAR AS valid_from, '9999-12-31' AS valid_to, true AS is_current,
       pts AS current_pts, pos AS current_pos
FROM latest_standings t JOIN seasoned USING (competition_id)
