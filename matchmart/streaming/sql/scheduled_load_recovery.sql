-- uses: drop_verdicts, seasoned
WITH firsts AS (SELECT competition_id, min(drop_date) AS first_drop FROM drop_verdicts GROUP BY ALL),
assumed AS (
    SELECT competition_id, arg_max(s.season_name, start_date) AS assumed_season
    FROM firsts JOIN competitions USING (competition_id) JOIN seasons s ON start_date <= first_drop
    GROUP BY competition_id
),
retried AS (
    SELECT v.*, coalesce(s.season_name, assumed_season) AS season,
           season IS NOT NULL AND files_are_sound AS ok
    FROM drop_verdicts v LEFT JOIN seasoned s USING (competition_id)
    LEFT JOIN assumed USING (competition_id)
),
ranked AS (
    SELECT *, drop_date = max(drop_date) FILTER (ok) OVER (PARTITION BY competition_id) AS shown
    FROM retried
)
SELECT competition_id, drop_date, load_status AS first_status,
       if(ok, 'SUCCESS', 'FAILED') AS final_status, season AS season_name,
       'DW Daily Load - ' || final_status AS subject, rejected_rows AS quarantined,
       if(shown, match_rows, 0) AS match_facts, if(shown, player_rows, 0) AS player_facts
FROM ranked
