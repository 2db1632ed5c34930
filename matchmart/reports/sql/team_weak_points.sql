-- uses: sides
SELECT *, conceded / matches AS conceded_per_match, wins / nullif(losses, 0) AS win_loss_ratio,
       rank() OVER (PARTITION BY competition_id ORDER BY conceded / matches DESC) AS weak_rank
FROM (
    SELECT competition_id, team, count(*) AS matches, count(*) FILTER (points = 3) AS wins,
           count(*) FILTER (points = 0) AS losses, sum(conceded)::BIGINT AS conceded
    FROM sides GROUP BY ALL
)
