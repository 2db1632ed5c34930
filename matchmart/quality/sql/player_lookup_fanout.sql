-- uses: typed_players
WITH dimension AS (SELECT DISTINCT player, jersey_no, position_name FROM typed_players),
plain AS (
    SELECT player, jersey_no, count(*) AS source_rows, sum(goals) AS goals
    FROM typed_players GROUP BY ALL
),
paired AS (
    SELECT player, jersey_no, count(*) AS paired_rows, sum(goals) AS paired_goals
    FROM typed_players JOIN dimension USING (player, jersey_no) GROUP BY ALL
)
SELECT player, jersey_no, members, source_rows, paired_rows,
       (paired_goals - goals)::BIGINT AS extra_goals
FROM (SELECT player, jersey_no, count(*) AS members FROM dimension GROUP BY ALL)
JOIN plain USING (player, jersey_no)
JOIN paired USING (player, jersey_no)
WHERE members > 1
