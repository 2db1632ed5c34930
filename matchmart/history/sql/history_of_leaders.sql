SELECT team_key, competition_id, team,
       row_number() OVER (PARTITION BY competition_id, team
                          ORDER BY valid_from, team_key) AS version_no,
       pts, current_pts, valid_from::VARCHAR AS valid_from, valid_to::VARCHAR AS valid_to, is_current
FROM team_versions
QUALIFY bool_or(is_current AND pos = 1) OVER (PARTITION BY competition_id, team)
