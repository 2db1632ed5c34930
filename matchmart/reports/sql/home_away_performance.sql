-- uses: sides
SELECT competition_id, team,
       count(*) FILTER (venue = 'home' AND points = 3) AS home_wins,
       count(*) FILTER (venue = 'home' AND points = 1) AS home_draws,
       count(*) FILTER (venue = 'home' AND points = 0) AS home_losses,
       count(*) FILTER (venue = 'away' AND points = 3) AS away_wins,
       count(*) FILTER (venue = 'away' AND points = 1) AS away_draws,
       count(*) FILTER (venue = 'away' AND points = 0) AS away_losses,
       (3 * home_wins + home_draws) / nullif(home_wins + home_draws + home_losses, 0) AS home_ppm,
       (3 * away_wins + away_draws) / nullif(away_wins + away_draws + away_losses, 0) AS away_ppm,
       home_ppm - away_ppm AS gap
FROM sides GROUP BY competition_id, team
