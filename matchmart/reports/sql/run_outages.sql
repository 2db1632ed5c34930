WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY competition_id ORDER BY load_start, load_id) AS n
    FROM load_log
),
outages AS (
    SELECT competition_id, min(n) AS first_n, max(n) AS last_n
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY competition_id ORDER BY n) AS island
        FROM runs WHERE load_status <> 'SUCCESS'
    )
    GROUP BY competition_id, island
)
SELECT f.load_id AS first_load_id, o.competition_id, f.load_start AS started_at,
       last_n - first_n + 1 AS failed_runs, f.error_message AS first_error,
       r.load_start AS recovered_at
FROM outages o
JOIN runs f ON f.competition_id = o.competition_id AND f.n = first_n
LEFT JOIN runs r ON r.competition_id = o.competition_id AND r.n = last_n + 1
