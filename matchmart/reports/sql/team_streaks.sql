-- uses: sides
WITH numbered AS (
    SELECT competition_id, team,
           row_number() OVER (PARTITION BY competition_id, team
                              ORDER BY match_date, match_id, venue = 'away') AS n,
           points = 3 AS winning, points > 0 AS unbeaten, points = 0 AS losing, scored = 0 AS goalless
    FROM sides WHERE match_date IS NOT NULL
),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY competition_id, team, kind, holds ORDER BY n) AS island
    FROM numbered UNPIVOT (holds FOR kind IN (winning, unbeaten, losing, goalless))
),
runs AS (
    SELECT competition_id, team, kind, count(*) FILTER (holds) AS matches
    FROM islands GROUP BY competition_id, team, kind, holds, island
)
SELECT competition_id, team,
       max(matches) FILTER (kind = 'winning') AS longest_winning,
       max(matches) FILTER (kind = 'unbeaten') AS longest_unbeaten,
       max(matches) FILTER (kind = 'losing') AS longest_losing,
       max(matches) FILTER (kind = 'goalless') AS longest_goalless
FROM runs GROUP BY ALL
