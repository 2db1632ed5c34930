-- The lines below the header, without their CR, and their fields with null for an empty one.
SELECT *, [nullif(field, '') FOR field IN string_split(text, ',')] AS f
FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS text FROM csv_lines WHERE line_no > 1)
