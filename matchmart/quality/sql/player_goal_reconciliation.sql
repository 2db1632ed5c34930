-- uses: teams, sides, valid_players
WITH played AS (SELECT competition_id, team, sum(scored) AS scored FROM sides GROUP BY ALL),
squads AS (
    SELECT competition_id, team, count(*) AS n, sum(goals) AS credited FROM valid_players GROUP BY ALL
)
SELECT competition_id, team, coalesce(scored, 0)::BIGINT AS match_goals,
       coalesce(n, 0) AS player_rows, coalesce(credited, 0)::BIGINT AS player_goals,
       match_goals - player_goals AS uncredited
FROM teams LEFT JOIN played USING (competition_id, team) LEFT JOIN squads USING (competition_id, team)
