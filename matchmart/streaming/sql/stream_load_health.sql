SELECT competition_id, count(*) AS runs, count(*) FILTER (NOT ok) AS failures,
       arg_min(load_id, age) AS last_load_id, arg_min(load_status, age) AS last_status,
       max(load_start) FILTER (ok) AS last_success,
       coalesce(min(age) FILTER (ok) - 1, count(*)) AS open_failures
FROM (
    SELECT *, load_status = 'SUCCESS' AS ok,
           row_number() OVER (PARTITION BY competition_id
                              ORDER BY load_start DESC, load_id DESC) AS age
    FROM load_log
)
GROUP BY competition_id
