-- uses: standings_lines
WITH too_dirty AS (
    SELECT competition_id, drop_date FROM standings_lines WHERE NOT accepted
    GROUP BY ALL HAVING count(*) > 10
),
chosen AS (
    SELECT competition_id, max(drop_date) AS drop_date
    FROM csv_lines ANTI JOIN too_dirty USING (competition_id, drop_date)
    WHERE file_kind = 'standings' GROUP BY ALL
)
SELECT *, NULL::DATE AS drop_date FROM standings ANTI JOIN chosen USING (competition_id)
UNION ALL
SELECT competition_id, team, pos, pld, w, d, l, gf, ga, gd, pts, drop_date
FROM standings_lines JOIN chosen USING (competition_id, drop_date) WHERE accepted
