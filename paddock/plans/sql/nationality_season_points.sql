SELECT race_year, upper(regexp_replace(driver_nationality, '^\s+|\s+$', '', 'g')) AS nationality,
       count(DISTINCT driver_id) AS drivers, sum(points) AS total_points
FROM race_results_final WHERE driver_nationality IS NOT NULL GROUP BY ALL
