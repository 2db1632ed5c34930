-- Every use of a team name outside the standings.
SELECT competition_id, 'home' AS team_role, home_team AS team FROM match_results
UNION ALL SELECT competition_id, 'away', away_team FROM match_results
UNION ALL SELECT competition_id, 'player', team FROM player_stats
