-- uses: base_versions
-- open: team_key
WITH usable AS (
    SELECT competition_id, team, snapshot_date AS day, s.pts, s.pos, false AS is_base
    FROM standing_snapshots s JOIN base_versions b USING (competition_id, team)
    WHERE s.pts IS NOT NULL AND s.pos IS NOT NULL AND snapshot_date > valid_from
    QUALIFY row_number() OVER (PARTITION BY competition_id, team, snapshot_date
                               ORDER BY received_at DESC) = 1
),
starts AS (
    SELECT * FROM (
        FROM usable
        UNION ALL SELECT competition_id, team, valid_from, pts, pos, true FROM base_versions
    )
    WINDOW w AS (PARTITION BY competition_id, team ORDER BY day)
    QUALIFY NOT is_base
        AND (pts IS DISTINCT FROM lag(pts) OVER w OR pos IS DISTINCT FROM lag(pos) OVER w)
),
spans AS (
    SELECT competition_id, team, min(day) AS first_day, max(day) AS last_day,
           arg_max(pts, day) AS last_pts, arg_max(pos, day) AS last_pos
    FROM starts GROUP BY ALL
)
SELECT team_key AS old_key, competition_id, team, pts, pos, valid_from::VARCHAR AS valid_from,
       if(is_current AND first_day IS NOT NULL, first_day - 1, valid_to)::VARCHAR AS valid_to,
       is_current AND first_day IS NULL AS is_current,
       coalesce(last_pts, current_pts) AS current_pts, coalesce(last_pos, current_pos) AS current_pos
FROM team_versions LEFT JOIN spans USING (competition_id, team)
UNION ALL
SELECT NULL, competition_id, team, pts, pos, day::VARCHAR,
       coalesce(lead(day) OVER (PARTITION BY competition_id, team ORDER BY day) - 1,
                DATE '9999-12-31')::VARCHAR,
       day = last_day, last_pts, last_pos
FROM starts JOIN spans USING (competition_id, team)
