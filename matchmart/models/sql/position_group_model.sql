-- open: predicted_group
SELECT competition_id, team, player, position_name,
       CASE WHEN position_name IN ('Goalkeeper', 'Defender', 'Midfielder', 'Forward')
            THEN position_name END AS label
FROM player_stats JOIN competitions USING (competition_id) JOIN seasons USING (season_name)
WHERE label IS NULL OR start_date >= DATE '2024-08-01'
