-- uses: valid_matches
SELECT competition_id, count(*) AS matches, sum(home_goals + away_goals)::BIGINT AS goals,
       goals / count(*) AS goals_per_match
FROM valid_matches GROUP BY competition_id
