-- uses: sides, seasoned
WITH played AS (
    SELECT league_name, team, season_name, season_no, count(*) AS matches,
           sum(points) / count(*) AS ppm
    FROM sides
    JOIN seasoned USING (competition_id)
    JOIN (SELECT season_name, row_number() OVER (ORDER BY start_date, season_name) AS season_no
          FROM seasons) USING (season_name)
    GROUP BY ALL
)
SELECT s.league_name, s.team, s.season_name, s.matches, s.ppm,
       p.ppm AS previous_ppm, s.ppm - p.ppm AS ppm_change
FROM played s
LEFT JOIN played p ON p.league_name = s.league_name AND p.team = s.team
    AND p.season_no = s.season_no - 1
