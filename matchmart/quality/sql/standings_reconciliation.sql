-- uses: latest_standings, sides
WITH derived AS (
    SELECT competition_id, team, count(*) AS played, sum(points)::BIGINT AS points,
           sum(scored)::BIGINT AS scored, sum(conceded)::BIGINT AS conceded
    FROM sides GROUP BY ALL
)
SELECT competition_id, team,
       pld - coalesce(played, 0) AS pld_gap, pts - coalesce(points, 0) AS pts_gap,
       gf - coalesce(scored, 0) AS gf_gap, ga - coalesce(conceded, 0) AS ga_gap,
       coalesce(pld_gap = 0 AND pts_gap = 0 AND gf_gap = 0 AND ga_gap = 0, false) AS agrees,
       coalesce(pld = w::BIGINT + d + l AND gd = gf::BIGINT - ga AND pts = 3 * w::BIGINT + d,
                false) AS adds_up
FROM latest_standings LEFT JOIN derived USING (competition_id, team)
