-- uses: latest_standings, base_versions
-- open: team_key
WITH changed AS (
    SELECT b.* REPLACE (s.pts AS pts, s.pos AS pos)
    FROM base_versions b JOIN latest_standings s USING (competition_id, team)
    WHERE s.pts <> b.pts OR s.pos <> b.pos
)
SELECT v.team_key AS old_key, competition_id, team,
       v.pos, v.pld, v.w, v.d, v.l, v.gf, v.ga, v.gd, v.pts, v.valid_from::VARCHAR AS valid_from,
       CASE WHEN c.team_key IS NOT NULL AND v.is_current THEN '2025-11-26'
            ELSE v.valid_to::VARCHAR END AS valid_to,
       v.is_current AND c.team_key IS NULL AS is_current,
       CASE WHEN c.team_key IS NULL THEN v.current_pts ELSE c.pts END AS current_pts,
       CASE WHEN c.team_key IS NULL THEN v.current_pos ELSE c.pos END AS current_pos
FROM team_versions v LEFT JOIN changed c USING (competition_id, team)
UNION ALL
SELECT NULL, competition_id, team, pos, pld, w, d, l, gf, ga, gd, pts,
       '2025-11-27', '9999-12-31', true, pts, pos
FROM changed
