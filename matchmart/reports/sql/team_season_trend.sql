-- uses: sides
SELECT match_id, venue, competition_id, team, match_date, row_number() OVER t AS match_no, points,
       (sum(points) OVER t)::BIGINT AS running_points,
       (sum(scored - conceded) OVER t)::BIGINT AS running_gd,
       (sum(points) OVER (t ROWS 4 PRECEDING))::BIGINT AS form_points
FROM sides
WHERE match_date IS NOT NULL
WINDOW t AS (PARTITION BY competition_id, team ORDER BY match_date, match_id, venue = 'away')
