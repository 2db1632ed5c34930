-- The competitions that have a season, with its start and date key.
SELECT c.*, s.start_date, CAST(strftime(s.start_date, '%Y%m%d') AS INTEGER) AS date_key
FROM competitions c JOIN seasons s ON s.season_name = c.season_name
