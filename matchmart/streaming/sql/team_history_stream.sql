WITH complete AS (FROM standing_snapshots WHERE pts IS NOT NULL AND pos IS NOT NULL),
daily AS (
    SELECT * FROM complete s
    WHERE NOT EXISTS (
        FROM complete o
        WHERE o.competition_id = s.competition_id AND o.team = s.team
          AND o.snapshot_date > s.snapshot_date AND o.received_at < s.received_at)
    QUALIFY row_number() OVER (PARTITION BY competition_id, team, snapshot_date
                               ORDER BY received_at DESC) = 1
),
starts AS (
    SELECT * FROM daily
    WINDOW t AS (PARTITION BY competition_id, team ORDER BY snapshot_date)
    QUALIFY pts IS DISTINCT FROM lag(pts) OVER t OR pos IS DISTINCT FROM lag(pos) OVER t
)
SELECT competition_id, team, snapshot_date::VARCHAR AS valid_from,
       coalesce(lag(snapshot_date) OVER newest - 1, DATE '9999-12-31')::VARCHAR AS valid_to,
       pts, pos, row_number() OVER newest = 1 AS is_current,
       first_value(pts) OVER newest AS current_pts, first_value(pos) OVER newest AS current_pos
FROM starts
WINDOW newest AS (PARTITION BY competition_id, team ORDER BY snapshot_date DESC)
