-- Each player's goals and appearances in a competition.
-- uses: valid_players
SELECT competition_id, player, jersey_no, position_name,
       sum(goals)::BIGINT AS goals, sum(appearances)::BIGINT AS appearances
FROM valid_players GROUP BY ALL
