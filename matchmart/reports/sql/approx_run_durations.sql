-- open: p50, p95, p99
SELECT date_trunc('month', load_start)::DATE AS month_start, load_status, count(*) AS n
FROM load_log WHERE load_end >= load_start GROUP BY ALL
