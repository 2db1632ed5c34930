-- uses: typed_players
-- open: profile
SELECT competition_id, team, player, (sum(appearances) + sum(substitutions))::BIGINT AS games,
       greatest(0, least(1, sum(goals) / games)) AS goal_rate,
       greatest(0, least(1, sum(yellow_cards) / games)) AS card_rate,
       greatest(0, least(1, sum(substitutions) / games)) AS sub_rate
FROM typed_players WHERE team IS NOT NULL AND player IS NOT NULL
GROUP BY competition_id, team, player HAVING games >= 10
