-- uses: valid_matches, versions_on_match_day
SELECT a.pos::BIGINT - h.pos AS place_gap, count(*) AS matches,
       count(*) FILTER (home_goals > away_goals) AS home_wins,
       count(*) FILTER (home_goals = away_goals) AS draws,
       count(*) FILTER (home_goals < away_goals) AS away_wins,
       home_wins / count(*) AS home_win_rate
FROM valid_matches
JOIN (FROM versions_on_match_day WHERE venue = 'home') h USING (match_id)
JOIN (FROM versions_on_match_day WHERE venue = 'away') a USING (match_id)
WHERE h.pos IS NOT NULL AND a.pos IS NOT NULL
GROUP BY place_gap
