SELECT race_year, team, count(*) AS entries, count(position) AS classified,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       sum(points) AS total_points, count(DISTINCT driver_id) AS drivers
FROM race_results_final GROUP BY ALL
