-- uses: valid_players
SELECT competition_id, team, count(DISTINCT (player, jersey_no, position_name)) AS squad_size,
       sum(goals)::BIGINT AS goals, sum(penalties)::BIGINT AS penalties,
       sum(substitutions)::BIGINT AS substitutions, sum(yellow_cards)::BIGINT AS yellow_cards,
       sum(red_cards)::BIGINT AS red_cards, max(member_goals)::BIGINT AS top_goals,
       CASE WHEN sum(goals) > 0 THEN max(member_goals) / sum(goals) END AS top_share
FROM (
    SELECT *, sum(goals) OVER (
        PARTITION BY competition_id, team, player, jersey_no, position_name) AS member_goals
    FROM valid_players
)
GROUP BY competition_id, team
