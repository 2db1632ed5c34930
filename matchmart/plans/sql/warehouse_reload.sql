-- uses: latest_standings, sides, valid_players, seasoned
WITH played AS (
    SELECT competition_id, team, count(*) FILTER (venue = 'home') AS home_matches,
           count(*) FILTER (venue = 'away') AS away_matches, sum(scored) AS goals_for
    FROM sides JOIN seasoned USING (competition_id) GROUP BY ALL
),
squads AS (
    SELECT competition_id, team, count(*) AS player_rows, sum(goals) AS player_goals
    FROM valid_players JOIN seasoned USING (competition_id) GROUP BY ALL
)
SELECT competition_id, team, pos, pts,
       coalesce(home_matches, 0) AS home_matches, coalesce(away_matches, 0) AS away_matches,
       coalesce(goals_for, 0)::BIGINT AS goals_for, coalesce(player_rows, 0) AS player_rows,
       coalesce(player_goals, 0)::BIGINT AS player_goals
FROM latest_standings
LEFT JOIN played USING (competition_id, team)
LEFT JOIN squads USING (competition_id, team)
