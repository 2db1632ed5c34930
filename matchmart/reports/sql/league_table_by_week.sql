-- uses: sides
WITH weeks AS (
    SELECT DISTINCT competition_id, date_trunc('week', match_date)::DATE + 6 AS week_end FROM sides
),
totals AS (
    SELECT competition_id, week_end, team, count(*) AS pld, sum(points)::BIGINT AS pts,
           sum(scored)::BIGINT AS gf, sum(scored - conceded)::BIGINT AS gd
    FROM sides JOIN weeks USING (competition_id) WHERE match_date <= week_end GROUP BY ALL
)
SELECT competition_id, week_end, team,
       row_number() OVER (PARTITION BY competition_id, week_end
                          ORDER BY pts DESC, gd DESC, gf DESC, team) AS pos,
       pld, pts, gf, gd
FROM totals
