-- uses: sides
WITH tallies AS (
    SELECT competition_id, team,
           coalesce(sum(scored) FILTER (venue = 'home'), 0)::BIGINT AS home_goals,
           coalesce(sum(scored) FILTER (venue = 'away'), 0)::BIGINT AS away_goals
    FROM sides GROUP BY ALL
)
SELECT *, home_goals - away_goals AS difference
FROM (
    SELECT competition_id, team, false AS is_total, home_goals, away_goals FROM tallies
    UNION ALL
    SELECT competition_id, NULL, true, sum(home_goals)::BIGINT, sum(away_goals)::BIGINT
    FROM tallies GROUP BY competition_id
)
