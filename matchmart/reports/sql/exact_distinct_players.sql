-- uses: typed_players
SELECT grain, label, count(*) AS members FROM (
    SELECT DISTINCT unnest(['season', 'country', 'all']) AS grain,
           unnest([season_name, country, 'all']) AS label, player, jersey_no, position_name
    FROM typed_players JOIN competitions USING (competition_id) WHERE player IS NOT NULL
) GROUP BY ALL
