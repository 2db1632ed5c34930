WITH cells AS (
    SELECT competition_id, column_name, trim(raw, ' ') AS text,
           regexp_full_match(text, '[+-]?[0-9]+') AS digits,
           TRY_CAST(text AS INTEGER) IS NOT NULL AS fits
    FROM player_stats
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        jersey_no, appearances, substitutions, goals, penalties, yellow_cards, red_cards))
)
SELECT competition_id, column_name,
       count(*) FILTER (digits AND fits) AS number_count,
       count(*) FILTER (text IS NULL) AS null_count,
       count(*) FILTER (text = '') AS blank_count,
       count(*) FILTER (digits AND NOT fits) AS overflow_count,
       count(*) FILTER (NOT digits AND text <> '') AS junk_count
FROM cells GROUP BY ALL
