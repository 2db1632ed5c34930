-- uses: drop_verdicts, published_drops, match_lines, player_lines
WITH outcomes AS (
    SELECT competition_id, count(*) AS drops, count(cause) AS failed_drops
    FROM drop_verdicts GROUP BY ALL
),
played AS (
    SELECT competition_id, drop_date, sum(home_goals + away_goals) AS scored
    FROM match_lines WHERE accepted GROUP BY ALL
),
squads AS (
    SELECT competition_id, drop_date,
           sum(TRY_CAST(regexp_extract(goals, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)) AS credited
    FROM player_lines WHERE accepted GROUP BY ALL
)
SELECT competition_id, drops, failed_drops, p.drop_date AS published_date,
       coalesce(standings_rows, 0) AS teams, coalesce(match_rows, 0) AS matches,
       coalesce(player_rows, 0) AS player_rows, coalesce(scored, 0)::BIGINT AS match_goals,
       coalesce(credited, 0)::BIGINT AS player_goals
FROM outcomes
LEFT JOIN published_drops p USING (competition_id)
LEFT JOIN played USING (competition_id, drop_date)
LEFT JOIN squads USING (competition_id, drop_date)
