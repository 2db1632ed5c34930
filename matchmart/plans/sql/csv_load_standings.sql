-- uses: standings_lines
SELECT competition_id, drop_date, line_no, accepted,
       count(*) FILTER (NOT accepted) OVER (PARTITION BY competition_id, drop_date) <= 10 AS file_ok,
       CASE WHEN accepted
            THEN COLUMNS(* EXCLUDE (competition_id, drop_date, line_no, accepted)) END AS "\0"
FROM standings_lines
