-- uses: valid_matches
SELECT r.competition_id, count(home_goals) AS loaded, count(*) - count(home_goals) AS rejected,
       coalesce(sum(home_goals), 0)::BIGINT AS home_goals,
       coalesce(sum(away_goals), 0)::BIGINT AS away_goals
FROM match_results r LEFT JOIN valid_matches USING (match_id)
GROUP BY r.competition_id
