-- The data lines of standings files. Values mean something only where the line is accepted.
-- uses: data_lines
SELECT competition_id, drop_date, line_no,
       len(f) = 10 AND coalesce(length(f[2]) <= 50, true)
           AND list_bool_and([f[i] IS NULL OR coalesce(n[i] BETWEEN 0 AND 255, false)
                              FOR i IN [1, 3, 4, 5, 6, 7, 8, 10]])
           AND (f[9] IS NULL OR coalesce(n[9] BETWEEN -32768 AND 32767, false)) AS accepted,
       f[2] AS team, n[1] AS pos, n[3] AS pld, n[4] AS w, n[5] AS d, n[6] AS l,
       n[7] AS gf, n[8] AS ga, n[9] AS gd, n[10] AS pts
FROM (
    SELECT *, [TRY_CAST(regexp_extract(x, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) FOR x IN f] AS n
    FROM data_lines WHERE file_kind = 'standings'
)
