-- uses: teams, seasoned
WITH outcomes AS (
    SELECT m.competition_id, 'match' AS fact,
           CASE WHEN date_key IS NULL THEN 'no_season'
                WHEN h.team IS NULL OR a.team IS NULL THEN 'unknown_team'
                WHEN regexp_full_match(score, '[0-9]{1,2}:[0-9]{1,2}') THEN 'loaded'
                ELSE 'bad_score' END AS outcome
    FROM match_results m
    LEFT JOIN seasoned s ON s.competition_id = m.competition_id
    LEFT JOIN teams h ON h.competition_id = m.competition_id AND h.team = m.home_team
    LEFT JOIN teams a ON a.competition_id = m.competition_id AND a.team = m.away_team
    UNION ALL
    SELECT p.competition_id, 'player',
           CASE WHEN date_key IS NULL THEN 'no_season'
                WHEN t.team IS NULL THEN 'unknown_team'
                WHEN player IS NULL OR position_name IS NULL THEN 'missing_value'
                ELSE 'loaded' END
    FROM player_stats p
    LEFT JOIN seasoned s ON s.competition_id = p.competition_id
    LEFT JOIN teams t ON t.competition_id = p.competition_id AND t.team = p.team
)
SELECT *, count(*) AS row_count FROM outcomes GROUP BY ALL
