-- uses: typed_players
-- open: p50, p90, p99
SELECT position_name, count(*) AS n
FROM typed_players WHERE position_name IS NOT NULL AND appearances >= 5 GROUP BY ALL
