SELECT driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM scored_final GROUP BY driver_name HAVING count(*) >= 50 ORDER BY total_points DESC
