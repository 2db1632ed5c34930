-- uses: team_mentions
WITH listings AS (SELECT competition_id, team, count(*) AS times FROM standings GROUP BY ALL),
names AS (
    SELECT * FROM (FROM team_mentions UNION ALL SELECT competition_id, 'listed', team FROM standings)
    LEFT JOIN listings USING (competition_id, team)
),
counts AS (
    SELECT competition_id,
           count(*) FILTER (team_role = 'listed') AS standings_rows,
           count(*) FILTER (team_role = 'home') AS match_rows,
           count(*) FILTER (team_role = 'player') AS player_rows,
           count(DISTINCT team) FILTER (times > 1) AS duplicate_teams,
           count(*) FILTER (team IS NULL OR length(team) > 50) AS bad_names,
           count(DISTINCT team) FILTER (times IS NULL AND team_role = 'home') AS orphan_home,
           count(DISTINCT team) FILTER (times IS NULL AND team_role = 'away') AS orphan_away,
           count(DISTINCT team) FILTER (times IS NULL AND team_role = 'player') AS orphan_player
    FROM names GROUP BY ALL
)
SELECT *, duplicate_teams + bad_names + orphan_home + orphan_away + orphan_player = 0 AS passed
FROM counts
