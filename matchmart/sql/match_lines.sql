-- The data lines of match files. Values mean something only where the line is accepted.
-- uses: data_lines
SELECT competition_id, drop_date, line_no,
       len(f) = 4 AND (f[1] IS NULL OR match_date IS NOT NULL)
           AND (f[3] IS NULL OR home_goals IS NOT NULL)
           AND coalesce(length(f[2]) <= 50, true) AND coalesce(length(f[4]) <= 50, true) AS accepted,
       match_date, f[2] AS home_team, f[4] AS away_team, home_goals, away_goals
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], ' *[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4} *')
                 AND NOT contains(f[1], '-0000')
                THEN try_strptime(trim(f[1], ' '), '%d-%b-%Y')::DATE END AS match_date,
           TRY_CAST(regexp_extract(f[3], '^ *([0-9]{1,2}):([0-9]{1,2}) *$', 1) AS INTEGER) AS home_goals,
           TRY_CAST(regexp_extract(f[3], '^ *([0-9]{1,2}):([0-9]{1,2}) *$', 2) AS INTEGER) AS away_goals
    FROM data_lines WHERE file_kind = 'matches'
)
