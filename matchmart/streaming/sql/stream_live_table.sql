-- uses: scored_results
WITH fixtures AS (
    SELECT * FROM scored_results
    WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY competition_id, match_date, home_team, away_team
                               ORDER BY received_at DESC, match_id DESC) = 1
)
SELECT competition_id, team, count(*) AS pld, count(*) FILTER (scored > conceded) AS w,
       count(*) FILTER (scored = conceded) AS d, count(*) FILTER (scored < conceded) AS l,
       sum(scored)::BIGINT AS gf, sum(conceded)::BIGINT AS ga, 3 * w + d AS pts
FROM (
    SELECT competition_id, home_team AS team, home_goals AS scored, away_goals AS conceded
    FROM fixtures
    UNION ALL SELECT competition_id, away_team, away_goals, home_goals FROM fixtures
)
GROUP BY competition_id, team
