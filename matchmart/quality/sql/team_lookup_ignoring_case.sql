-- uses: team_mentions, teams
WITH spellings AS (
    SELECT n.competition_id, n.team, if(bool_or(t.team = n.team), n.team, min(t.team)) AS resolved
    FROM (SELECT DISTINCT competition_id, team FROM team_mentions) n
    JOIN teams t ON t.competition_id = n.competition_id
        AND lower(rtrim(t.team, ' ')) = lower(rtrim(n.team, ' '))
    GROUP BY n.competition_id, n.team
)
SELECT match_id, m.competition_id, h.resolved AS home_resolved, a.resolved AS away_resolved,
       h.resolved IS NOT NULL AND a.resolved IS NOT NULL
           AND (h.resolved <> home_team OR a.resolved <> away_team) AS recovered
FROM match_results m
LEFT JOIN spellings h ON h.competition_id = m.competition_id AND h.team = m.home_team
LEFT JOIN spellings a ON a.competition_id = m.competition_id AND a.team = m.away_team
