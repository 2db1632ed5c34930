-- uses: teams, typed_players, scored_results, seasoned
WITH clubs AS (
    SELECT competition_id, lower(rtrim(team, ' ')) AS club, min(team) AS name FROM teams GROUP BY ALL
),
folded AS (
    SELECT *, lower(rtrim(team, ' ')) AS club, lower(rtrim(player, ' ')) AS person,
           lower(rtrim(position_name, ' ')) AS place
    FROM typed_players
),
placed AS (
    SELECT f.*, min(position_name) OVER (PARTITION BY place) AS place_name,
           c.name IS NOT NULL AND date_key IS NOT NULL AND person IS NOT NULL AND place IS NOT NULL
               AS is_fact
    FROM folded f
    LEFT JOIN clubs c USING (competition_id, club)
    LEFT JOIN seasoned USING (competition_id)
),
played AS (
    SELECT m.competition_id, unnest([h.club, a.club]) AS club, unnest([true, false]) AS at_home
    FROM scored_results m
    JOIN seasoned USING (competition_id)
    JOIN clubs h ON h.competition_id = m.competition_id AND h.club = lower(rtrim(home_team, ' '))
    JOIN clubs a ON a.competition_id = m.competition_id AND a.club = lower(rtrim(away_team, ' '))
),
squads AS (SELECT competition_id, club, count(*) AS n FROM placed WHERE is_fact GROUP BY ALL)
SELECT 'team' AS dimension, competition_id, name, NULL::INTEGER AS jersey_no,
       NULL::VARCHAR AS position_name, count(*) FILTER (at_home) AS home_matches,
       count(*) FILTER (NOT at_home) AS away_matches, coalesce(max(n), 0) AS player_rows
FROM clubs LEFT JOIN played USING (competition_id, club) LEFT JOIN squads USING (competition_id, club)
GROUP BY competition_id, name
UNION ALL SELECT 'player', NULL, min(player), jersey_no, place_name, 0, 0, count(*) FILTER (is_fact)
FROM placed WHERE person IS NOT NULL GROUP BY person, jersey_no, place_name
UNION ALL SELECT 'position', NULL, place_name, NULL, NULL, 0, 0, count(*) FILTER (is_fact)
FROM placed WHERE place IS NOT NULL GROUP BY place_name
