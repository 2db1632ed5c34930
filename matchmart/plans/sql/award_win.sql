SELECT * REPLACE (w + awarded::BIGINT AS w, pts + 3 * awarded::BIGINT AS pts)
FROM (SELECT *, coalesce(pos = 2, false) AS awarded FROM standings)
