-- uses: teams, typed_players, valid_matches, valid_players, seasoned
SELECT 'dim_date' AS table_name, count(*) AS row_count, NULL::BIGINT AS goals FROM seasons
UNION ALL SELECT 'dim_league', count(*), NULL FROM competitions
UNION ALL SELECT 'dim_team', count(*), NULL FROM teams
UNION ALL SELECT 'dim_player', count(*), NULL
FROM (SELECT DISTINCT player, jersey_no, position_name FROM typed_players WHERE player IS NOT NULL)
UNION ALL SELECT 'dim_position', count(DISTINCT position_name), NULL FROM player_stats
UNION ALL SELECT 'fact_match_results', count(*), coalesce(sum(home_goals + away_goals), 0)::BIGINT
FROM valid_matches JOIN seasoned USING (competition_id)
UNION ALL SELECT 'fact_player_season', count(*), coalesce(sum(goals), 0)::BIGINT
FROM valid_players JOIN seasoned USING (competition_id)
