-- uses: regulars
SELECT * FROM regulars
QUALIFY row_number() OVER (
    PARTITION BY competition_id
    ORDER BY goals DESC, rate DESC, appearances DESC, player, jersey_no, position_name) = 1
