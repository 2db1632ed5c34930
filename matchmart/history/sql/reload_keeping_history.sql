-- uses: latest_standings, base_versions, valid_matches
WITH stored AS (SELECT competition_id, team, count(*) AS stored_rows FROM team_versions GROUP BY ALL),
hosted AS (SELECT competition_id, home_team AS team, count(*) AS n FROM valid_matches GROUP BY ALL),
merged AS (
    SELECT competition_id, team, stored_rows, s, b,
           CASE WHEN s.team IS NULL THEN 'absent'
                WHEN b.team_key IS NULL THEN 'new'
                WHEN s.pts IS DISTINCT FROM b.pts OR s.pos IS DISTINCT FROM b.pos THEN 'changed'
                ELSE 'same' END AS action,
           action IN ('new', 'changed') AS gained
    FROM latest_standings s
    FULL JOIN stored USING (competition_id, team)
    LEFT JOIN base_versions b USING (competition_id, team)
)
SELECT competition_id, team, action, coalesce(stored_rows, 0) + gained::INTEGER AS versions,
       if(gained, s.pld, b.pld) AS pld, if(gained, s.pts, b.pts) AS pts,
       if(gained, s.pos, b.pos) AS pos, coalesce(n, 0) AS home_matches
FROM merged LEFT JOIN hosted USING (competition_id, team)
