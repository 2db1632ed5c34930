-- uses: valid_matches
-- open: p_home, p_draw, p_away
SELECT match_id, competition_id,
       CASE WHEN home_goals > away_goals THEN 'home'
            WHEN home_goals = away_goals THEN 'draw' ELSE 'away' END AS outcome
FROM valid_matches WHERE match_date >= DATE '2024-08-01'
