-- uses: base_versions
SELECT competition_id, team, team_key, pts, pos, valid_from::VARCHAR AS valid_from, current_rows
FROM base_versions
JOIN (SELECT competition_id, team, count(*) AS current_rows
      FROM team_versions WHERE is_current GROUP BY ALL) USING (competition_id, team)
