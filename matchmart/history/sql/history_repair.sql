WITH kept AS (
    SELECT * FROM team_versions
    QUALIFY team_key = max(team_key) OVER (PARTITION BY competition_id, team, valid_from)
),
mended AS (
    SELECT *, coalesce(lag(valid_from) OVER newest - 1, DATE '9999-12-31') AS new_to,
           row_number() OVER newest = 1 AS new_flag,
           first_value(pts) OVER newest AS new_pts, first_value(pos) OVER newest AS new_pos
    FROM kept
    WINDOW newest AS (PARTITION BY competition_id, team ORDER BY valid_from DESC)
)
SELECT team_key, competition_id, team, pts, pos, valid_from::VARCHAR AS valid_from,
       new_to::VARCHAR AS valid_to, new_flag AS is_current,
       new_pts AS current_pts, new_pos AS current_pos,
       new_to <> m.valid_to OR new_flag <> m.is_current OR new_pts IS DISTINCT FROM m.current_pts
           OR new_pos IS DISTINCT FROM m.current_pos AS repaired
FROM mended m
