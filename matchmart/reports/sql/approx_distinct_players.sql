-- open: members
SELECT grain, label, count(*) AS row_count
FROM (
    SELECT unnest(['season', 'country', 'all']) AS grain, unnest([season_name, country, 'all']) AS label
    FROM player_stats JOIN competitions USING (competition_id) WHERE player IS NOT NULL
)
WHERE label IS NOT NULL GROUP BY ALL
