-- Each team's current version with the highest key.
SELECT * FROM team_versions
WHERE is_current
QUALIFY team_key = max(team_key) OVER (PARTITION BY competition_id, team)
