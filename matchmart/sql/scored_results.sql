-- The results with a readable score.
SELECT *,
       TRY_CAST(split_part(score, ':', 1) AS INTEGER) AS home_goals,
       TRY_CAST(split_part(score, ':', 2) AS INTEGER) AS away_goals
FROM match_results
WHERE regexp_full_match(score, '[0-9]{1,2}:[0-9]{1,2}')
