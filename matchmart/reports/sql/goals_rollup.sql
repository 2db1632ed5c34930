-- uses: valid_matches
WITH placed AS (FROM valid_matches JOIN competitions USING (competition_id)),
levels AS (
    SELECT 'country_season' AS grain, country, season_name, home_goals, away_goals FROM placed
    UNION ALL SELECT 'country', country, NULL, home_goals, away_goals FROM placed
    UNION ALL SELECT 'season', NULL, season_name, home_goals, away_goals FROM placed
    UNION ALL SELECT 'all', NULL, NULL, home_goals, away_goals FROM placed
)
SELECT grain, country, season_name, count(*) AS matches,
       count(*) FILTER (home_goals > away_goals) AS home_wins,
       count(*) FILTER (home_goals = away_goals) AS draws,
       count(*) FILTER (home_goals < away_goals) AS away_wins,
       sum(home_goals + away_goals)::BIGINT AS goals, goals / count(*) AS goals_per_match
FROM levels GROUP BY grain, country, season_name
