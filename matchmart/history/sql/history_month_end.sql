-- uses: seasoned
WITH month_ends AS (
    SELECT competition_id, last_day(start_date + to_months(unnest(range(12))::INTEGER)) AS month_end
    FROM seasoned
)
SELECT competition_id, team, month_end, team_key, pts, pos
FROM team_versions JOIN month_ends USING (competition_id)
WHERE month_end BETWEEN valid_from AND valid_to
QUALIFY team_key = max(team_key) OVER (PARTITION BY competition_id, team, month_end)
