-- Each valid match as each of its two sides saw it.
-- uses: valid_matches
SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END AS points
FROM (
    SELECT match_id, competition_id, match_date, 'home' AS venue, home_team AS team,
           home_goals AS scored, away_goals AS conceded
    FROM valid_matches
    UNION ALL
    SELECT match_id, competition_id, match_date, 'away', away_team, away_goals, home_goals
    FROM valid_matches
)
