-- uses: team_mentions, teams
SELECT competition_id, team_role, team, count(*) AS row_count
FROM team_mentions ANTI JOIN teams USING (competition_id, team) GROUP BY ALL
