-- open: team_key
WITH daily AS (
    SELECT * FROM standing_snapshots
    QUALIFY row_number() OVER (PARTITION BY competition_id, team, snapshot_date
                               ORDER BY received_at DESC) = 1
),
starts AS (
    SELECT * FROM daily
    WINDOW t AS (PARTITION BY competition_id, team ORDER BY snapshot_date)
    QUALIFY row_number() OVER t = 1
         OR pts IS DISTINCT FROM lag(pts) OVER t OR pos IS DISTINCT FROM lag(pos) OVER t
)
SELECT competition_id, team, pos, pld, w, d, l, gf, ga, gd, pts,
       snapshot_date::VARCHAR AS valid_from,
       coalesce(lag(snapshot_date) OVER newest - 1, DATE '9999-12-31')::VARCHAR AS valid_to,
       row_number() OVER newest = 1 AS is_current,
       first_value(pts) OVER newest AS current_pts, first_value(pos) OVER newest AS current_pos
FROM starts
WINDOW newest AS (PARTITION BY competition_id, team ORDER BY snapshot_date DESC)
