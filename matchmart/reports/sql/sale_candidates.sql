-- uses: regulars
SELECT *, sum(goals) OVER peers / sum(appearances) OVER peers AS position_rate
FROM regulars
WINDOW peers AS (PARTITION BY competition_id, position_name)
QUALIFY position_rate > 0 AND rate < position_rate / 2
