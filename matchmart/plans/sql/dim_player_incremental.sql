-- uses: typed_players, seasoned
-- open: player_key
SELECT player, jersey_no, position_name,
       arg_min(season_name, start_date) AS first_season,
       arg_max(season_name, start_date) AS last_season,
       count(DISTINCT season_name) AS season_count
FROM typed_players JOIN seasoned USING (competition_id)
WHERE player IS NOT NULL GROUP BY ALL
