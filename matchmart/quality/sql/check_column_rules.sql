-- uses: typed_players
WITH counts AS (
    SELECT 'standings' AS table_name, unnest([
        ('team', 'not_null', count(*) FILTER (team IS NULL)),
        ('team', 'length', count(*) FILTER (length(team) > 50)),
        ('pos', 'range', count(*) FILTER (pos NOT BETWEEN 0 AND 255)),
        ('pld', 'range', count(*) FILTER (pld NOT BETWEEN 0 AND 255)),
        ('w', 'range', count(*) FILTER (w NOT BETWEEN 0 AND 255)),
        ('d', 'range', count(*) FILTER (d NOT BETWEEN 0 AND 255)),
        ('l', 'range', count(*) FILTER (l NOT BETWEEN 0 AND 255)),
        ('gf', 'range', count(*) FILTER (gf NOT BETWEEN 0 AND 255)),
        ('ga', 'range', count(*) FILTER (ga NOT BETWEEN 0 AND 255)),
        ('gd', 'range', count(*) FILTER (gd NOT BETWEEN -32768 AND 32767)),
        ('pts', 'range', count(*) FILTER (pts NOT BETWEEN 0 AND 255))
    ]) AS result FROM standings
    UNION ALL
    SELECT 'match_results' AS table_name, unnest([
        ('home_team', 'not_null', count(*) FILTER (home_team IS NULL)),
        ('home_team', 'length', count(*) FILTER (length(home_team) > 50)),
        ('away_team', 'not_null', count(*) FILTER (away_team IS NULL)),
        ('away_team', 'length', count(*) FILTER (length(away_team) > 50)),
        ('score', 'not_null', count(*) FILTER (score IS NULL))
    ]) AS result FROM match_results
    UNION ALL
    SELECT 'player_stats' AS table_name, unnest([
        ('team', 'not_null', count(*) FILTER (team IS NULL)),
        ('team', 'length', count(*) FILTER (length(team) > 50)),
        ('player', 'not_null', count(*) FILTER (player IS NULL)),
        ('player', 'length', count(*) FILTER (length(player) > 100)),
        ('position_name', 'not_null', count(*) FILTER (position_name IS NULL)),
        ('position_name', 'length', count(*) FILTER (length(position_name) > 50)),
        ('jersey_no', 'range', count(*) FILTER (jersey_no NOT BETWEEN 0 AND 255))
    ]) AS result FROM typed_players
)
SELECT table_name, result[1] AS column_name, result[2] AS rule, result[3] AS violations FROM counts
