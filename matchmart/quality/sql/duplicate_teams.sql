SELECT competition_id, team, count(*) AS row_count FROM standings GROUP BY ALL HAVING count(*) > 1
