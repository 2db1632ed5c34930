-- Player rows with a name, a position and a known team.
-- uses: typed_players, teams
SELECT * FROM typed_players JOIN teams USING (competition_id, team)
WHERE player IS NOT NULL AND position_name IS NOT NULL
