-- The data lines of player files. Values mean something only where the line is accepted.
-- uses: data_lines
SELECT competition_id, drop_date, line_no,
       len(f) = 10 AND list_bool_and([
           coalesce(length(f[i]) <= [50, 20, 100, 50, 20, 20, 20, 20, 20, 20][i], true)
           FOR i IN range(1, 11)]) AS accepted,
       f[1] AS team, f[2] AS jersey_no, f[3] AS player, f[4] AS position_name, f[5] AS appearances,
       f[6] AS substitutions, f[7] AS goals, f[8] AS penalties, f[9] AS yellow_cards,
       f[10] AS red_cards
FROM data_lines WHERE file_kind = 'players'
