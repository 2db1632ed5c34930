-- uses: scored_results
SELECT competition_id, match_date, home_team, away_team, count(*) AS reports,
       first(home_goals || ':' || away_goals ORDER BY received_at, match_id) AS first_score,
       last(home_goals || ':' || away_goals ORDER BY received_at, match_id) AS last_score,
       (max(received_at)::DATE - min(received_at)::DATE)::INTEGER AS days_apart
FROM scored_results
WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT (home_goals, away_goals)) > 1
