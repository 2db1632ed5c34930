-- uses: regulars
SELECT *, row_number() OVER (PARTITION BY competition_id
                             ORDER BY rate DESC, player, jersey_no, position_name) AS place
FROM regulars QUALIFY place <= 10
