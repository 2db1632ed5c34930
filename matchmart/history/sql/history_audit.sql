-- uses: base_versions
WITH steps AS (
    SELECT team_key, valid_from - lag(valid_to) OVER (
        PARTITION BY competition_id, team ORDER BY valid_from, team_key) AS days
    FROM team_versions WHERE valid_from <= valid_to
)
SELECT competition_id, team, count(*) AS versions, count(*) FILTER (v.is_current) AS current_rows,
       count(*) FILTER (v.valid_to < v.valid_from) AS inverted,
       count(*) FILTER (days > 1) AS gap_count, count(*) FILTER (days <= 0) AS overlap_count,
       count(b.team_key) FILTER (v.current_pts IS DISTINCT FROM b.pts
                                 OR v.current_pos IS DISTINCT FROM b.pos) AS stale,
       current_rows = 1 AND inverted = 0 AND gap_count = 0 AND overlap_count = 0
           AND stale = 0 AS sound
FROM team_versions v
LEFT JOIN steps s ON s.team_key = v.team_key
LEFT JOIN base_versions b USING (competition_id, team)
GROUP BY competition_id, team
