-- uses: team_mentions, teams
WITH named AS (
    SELECT team_role || '_team' AS relation, competition_id, team FROM team_mentions
    UNION ALL SELECT 'version_team', competition_id, team FROM team_versions
),
entered AS (
    SELECT 'match_competition' AS relation, competition_id FROM match_results
    UNION ALL SELECT 'player_competition', competition_id FROM player_stats
),
children AS (
    SELECT relation, [competition_id::VARCHAR, n.team] AS target, t.team IS NULL AS orphan
    FROM named n LEFT JOIN teams t USING (competition_id, team) WHERE n.team IS NOT NULL
    UNION ALL
    SELECT relation, [competition_id::VARCHAR], league_name IS NULL
    FROM entered LEFT JOIN competitions USING (competition_id)
    UNION ALL
    SELECT 'competition_season', [season_name], start_date IS NULL
    FROM competitions LEFT JOIN seasons USING (season_name) WHERE season_name IS NOT NULL
)
SELECT relation, count(orphan) AS checked, count(*) FILTER (orphan) AS violations,
       count(DISTINCT target) FILTER (orphan) AS missing_keys, violations = 0 AS passed
FROM (SELECT unnest(['home_team', 'away_team', 'player_team', 'version_team', 'match_competition',
                     'player_competition', 'competition_season']) AS relation)
LEFT JOIN children USING (relation)
GROUP BY relation
