SELECT competition_id, day + 1 AS first_missed,
       lead(day) OVER (PARTITION BY competition_id ORDER BY day) - 1 AS last_missed,
       (last_missed - day)::INTEGER AS missed_days
FROM (SELECT DISTINCT competition_id, load_start::DATE AS day FROM load_log)
QUALIFY missed_days > 0
