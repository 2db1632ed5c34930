-- uses: player_totals
SELECT *,
       rank() OVER (PARTITION BY competition_id ORDER BY goals DESC) AS overall_rank,
       rank() OVER (PARTITION BY competition_id, position_name ORDER BY goals DESC) AS position_rank
FROM player_totals
QUALIFY goals > 0 AND (overall_rank <= 10 OR position_rank <= 10)
