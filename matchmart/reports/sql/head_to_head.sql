-- uses: sides
SELECT league_name, a.team AS team_a, b.team AS team_b, count(*) AS matches,
       count(*) FILTER (a.points = 3) AS a_wins, count(*) FILTER (a.points = 1) AS draws,
       count(*) FILTER (b.points = 3) AS b_wins, sum(a.scored)::BIGINT AS a_goals,
       sum(b.scored)::BIGINT AS b_goals, max(a.match_date) AS last_met
FROM sides a
JOIN sides b USING (competition_id, match_id)
JOIN competitions USING (competition_id)
WHERE a.team < b.team
GROUP BY ALL
