-- uses: sides
SELECT competition_id, team,
       row_number() OVER (PARTITION BY competition_id
                          ORDER BY pts DESC, gf - ga DESC, gf DESC, team) AS pos,
       pld, w, d, l, gf, ga, gf - ga AS gd, pts
FROM (
    SELECT competition_id, team, count(*) AS pld, count(*) FILTER (points = 3) AS w,
           count(*) FILTER (points = 1) AS d, count(*) FILTER (points = 0) AS l,
           sum(scored)::BIGINT AS gf, sum(conceded)::BIGINT AS ga, sum(points)::BIGINT AS pts
    FROM sides GROUP BY ALL
)
