SELECT driver_id, arg_max(driver_name, (race_date, race_id)) AS driver_name, count(*) AS starts,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       count(position) AS classified, sum(points) AS total_points,
       min(race_year) AS first_year, max(race_year) AS last_year
FROM race_results_final GROUP BY driver_id
