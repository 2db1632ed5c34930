-- The scored results between two known teams.
-- uses: scored_results, teams
SELECT m.*
FROM scored_results m
JOIN teams h ON h.competition_id = m.competition_id AND h.team = m.home_team
JOIN teams a ON a.competition_id = m.competition_id AND a.team = m.away_team
