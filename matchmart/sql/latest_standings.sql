-- The most advanced standings row of each named team.
SELECT * FROM standings
WHERE team IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY competition_id, team
    ORDER BY pld DESC NULLS LAST, pts DESC NULLS LAST, pos DESC NULLS LAST,
             w DESC NULLS LAST, d DESC NULLS LAST, l DESC NULLS LAST,
             gf DESC NULLS LAST, ga DESC NULLS LAST, gd DESC NULLS LAST) = 1
