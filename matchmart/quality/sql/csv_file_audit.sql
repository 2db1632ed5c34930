-- uses: data_lines
WITH layouts(file_kind, width, header) AS (VALUES
    ('standings', 10, 'pos,team,pld,w,d,l,gf,ga,gd,pts'),
    ('matches', 4, 'match_date,home_team,score,away_team'),
    ('players', 10, 'team,jersey_no,player,position_name,'
                    || 'appearances,substitutions,goals,penalties,yellow_cards,red_cards')
),
files AS (
    SELECT competition_id, drop_date, file_kind, width,
           bool_or(line_no = 1
                   AND regexp_full_match(line_text, '\x{FEFF}?' || header || '\r?')) AS header_ok
    FROM csv_lines JOIN layouts USING (file_kind) GROUP BY ALL
)
SELECT competition_id, drop_date, file_kind, header_ok, count(text) AS data_lines,
       count(*) FILTER (text = '') AS blank_lines, count(*) FILTER (len(f) <> width) AS wrong_width,
       count(text) - count(DISTINCT text) AS repeated_lines
FROM files LEFT JOIN data_lines USING (competition_id, drop_date, file_kind)
GROUP BY ALL
