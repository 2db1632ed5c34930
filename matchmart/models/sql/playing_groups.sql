-- uses: teams, valid_matches
WITH RECURSIVE meetings AS (
    SELECT competition_id, home_team AS team, away_team AS opponent FROM valid_matches
    UNION SELECT competition_id, away_team, home_team FROM valid_matches
),
reached(competition_id, team, other) AS (
    SELECT competition_id, team, team FROM teams
    UNION
    SELECT r.competition_id, r.team, m.opponent
    FROM reached r JOIN meetings m ON m.competition_id = r.competition_id AND m.team = r.other
)
SELECT competition_id, team, min(other) AS group_name, count(*) AS group_size
FROM reached GROUP BY ALL
