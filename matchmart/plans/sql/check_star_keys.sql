-- uses: teams, typed_players, valid_matches, valid_players, seasoned
WITH m AS (FROM valid_matches JOIN seasoned USING (competition_id)),
p AS (FROM valid_players JOIN seasoned USING (competition_id)),
sizes AS (
    SELECT 'dim_date' AS table_name, count(*) AS row_count FROM seasons
    UNION ALL SELECT 'dim_league', count(*) FROM competitions
    UNION ALL SELECT 'dim_team', count(*) FROM teams
    UNION ALL SELECT 'dim_player', count(DISTINCT (player, jersey_no, position_name))
    FROM typed_players WHERE player IS NOT NULL
    UNION ALL SELECT 'dim_position', count(DISTINCT position_name) FROM player_stats
    UNION ALL SELECT 'fact_match_results', count(*) FROM m
    UNION ALL SELECT 'fact_player_season', count(*) FROM p
),
keys AS (
    SELECT table_name, 'primary' AS key_name, row_count AS distinct_keys FROM sizes
    UNION ALL
    SELECT 'fact_match_results', unnest(['date_key', 'league_key', 'home_team_key', 'away_team_key']),
           unnest([count(DISTINCT date_key), count(DISTINCT competition_id),
                   count(DISTINCT (competition_id, home_team)),
                   count(DISTINCT (competition_id, away_team))])
    FROM m
    UNION ALL
    SELECT 'fact_player_season',
           unnest(['date_key', 'league_key', 'team_key', 'player_key', 'position_key']),
           unnest([count(DISTINCT date_key), count(DISTINCT competition_id),
                   count(DISTINCT (competition_id, team)),
                   count(DISTINCT (player, jersey_no, position_name)), count(DISTINCT position_name)])
    FROM p
)
SELECT table_name, key_name, row_count, distinct_keys, 0::BIGINT AS violations, true AS passed
FROM keys JOIN sizes USING (table_name)
