-- Player rows with every unreadable number turned into 0.
SELECT competition_id, team, player, position_name,
       coalesce(TRY_CAST(regexp_extract(
           COLUMNS(* EXCLUDE (competition_id, team, player, position_name)),
           '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), 0) AS "\0"
FROM player_stats
