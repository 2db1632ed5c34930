SELECT date_trunc('month', load_start)::DATE AS month_start, load_status,
       epoch(load_end - load_start) AS seconds
FROM load_log WHERE load_end >= load_start
