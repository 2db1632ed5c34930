-- uses: valid_matches
SELECT *, row_number() OVER (PARTITION BY competition_id ORDER BY goals DESC, team_a, team_b) AS place
FROM (
    SELECT competition_id, least(home_team, away_team) AS team_a,
           greatest(home_team, away_team) AS team_b, count(*) AS matches,
           sum(home_goals + away_goals)::BIGINT AS goals
    FROM valid_matches GROUP BY ALL
)
QUALIFY place <= 10
