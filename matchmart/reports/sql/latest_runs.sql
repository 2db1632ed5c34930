SELECT load_id, competition_id,
       row_number() OVER (PARTITION BY competition_id ORDER BY load_id DESC) AS recency,
       row_number() OVER (ORDER BY load_id DESC) <= 5 AS newest_overall,
       load_start, load_end, load_status, error_message
FROM load_log QUALIFY recency <= 5
