-- The distinct named teams of the standings.
SELECT DISTINCT competition_id, team FROM standings WHERE team IS NOT NULL
