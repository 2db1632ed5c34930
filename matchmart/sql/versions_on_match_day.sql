-- For each side of each result, the version in force on its day.
SELECT s.match_id, s.venue, v.*
FROM (
    SELECT match_id, competition_id, match_date, 'home' AS venue, home_team AS team
    FROM match_results
    UNION ALL
    SELECT match_id, competition_id, match_date, 'away', away_team FROM match_results
) s
JOIN team_versions v ON v.competition_id = s.competition_id AND v.team = s.team
    AND s.match_date BETWEEN v.valid_from AND v.valid_to
QUALIFY v.team_key = max(v.team_key) OVER (PARTITION BY s.match_id, s.venue)
