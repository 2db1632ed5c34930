SELECT team_key, competition_id, team, pts, pos,
       lag(pts) OVER t AS previous_pts, lag(pos) OVER t AS previous_pos,
       pts::BIGINT - lag(pts) OVER t AS pts_gained, lag(pos) OVER t - pos::BIGINT AS places_gained
FROM team_versions
WINDOW t AS (PARTITION BY competition_id, team ORDER BY valid_from, team_key)
