-- Each competition's latest successful drop.
-- uses: drop_verdicts
SELECT * FROM drop_verdicts
WHERE cause IS NULL
QUALIFY drop_date = max(drop_date) OVER (PARTITION BY competition_id)
