-- uses: scored_results
SELECT competition_id, date_trunc('week', match_date)::DATE AS week_start,
       count(*) FILTER (NOT late) AS matches,
       coalesce(sum(home_goals + away_goals) FILTER (NOT late), 0)::BIGINT AS goals,
       count(*) FILTER (late) AS late_reports
FROM (SELECT *, received_at::DATE - match_date > 7 AS late FROM scored_results)
WHERE match_date IS NOT NULL GROUP BY ALL
