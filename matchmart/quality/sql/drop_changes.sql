-- uses: data_lines
WITH files AS (
    SELECT *, lag(drop_date) OVER (PARTITION BY competition_id, file_kind
                                   ORDER BY drop_date) AS previous_date
    FROM (SELECT DISTINCT competition_id, drop_date, file_kind FROM csv_lines)
),
texts AS (
    SELECT p.competition_id, p.drop_date, p.file_kind, previous_date, text,
           count(*) FILTER (l.drop_date = p.drop_date) AS n,
           count(*) FILTER (l.drop_date = previous_date) AS m
    FROM files p
    LEFT JOIN data_lines l ON l.competition_id = p.competition_id AND l.file_kind = p.file_kind
    WHERE previous_date IS NOT NULL
    GROUP BY ALL
)
SELECT competition_id, drop_date, file_kind, previous_date, sum(least(n, m))::BIGINT AS kept,
       sum(greatest(n - m, 0))::BIGINT AS added, sum(greatest(m - n, 0))::BIGINT AS removed
FROM texts GROUP BY ALL
