WITH keys AS (
    SELECT 'standings_team' AS check_name, [competition_id::VARCHAR, team] AS parts FROM standings
    UNION ALL SELECT 'match_id', [match_id::VARCHAR] FROM match_results
    UNION ALL SELECT 'match_fixture', [competition_id::VARCHAR, match_date::VARCHAR, home_team, away_team]
    FROM match_results
    UNION ALL SELECT 'player_at_team', [competition_id::VARCHAR, team, player, jersey_no]
    FROM player_stats
    UNION ALL SELECT 'version_key', [team_key::VARCHAR] FROM team_versions
    UNION ALL SELECT 'version_start', [competition_id::VARCHAR, team, valid_from::VARCHAR]
    FROM team_versions
    UNION ALL SELECT 'competition_id', [competition_id::VARCHAR] FROM competitions
    UNION ALL SELECT 'load_id', [load_id::VARCHAR] FROM load_log
),
judged AS (
    SELECT check_name,
           list_count(parts) < len(parts) OR count(*) OVER (PARTITION BY check_name, parts) > 1 AS bad
    FROM keys
)
SELECT check_name, count(bad) AS row_count, count(*) FILTER (bad) AS violations,
       violations = 0 AS passed
FROM (SELECT unnest(['standings_team', 'match_id', 'match_fixture', 'player_at_team', 'version_key',
                     'version_start', 'competition_id', 'load_id']) AS check_name)
LEFT JOIN judged USING (check_name)
GROUP BY check_name
