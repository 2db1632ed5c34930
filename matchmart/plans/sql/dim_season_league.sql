-- uses: seasoned
-- open: league_key
SELECT c.*, date_key, start_date AS full_date,
       year(start_date)::INTEGER AS season_year_start,
       year(start_date)::INTEGER + 1 AS season_year_end
FROM competitions c LEFT JOIN seasoned USING (competition_id)
