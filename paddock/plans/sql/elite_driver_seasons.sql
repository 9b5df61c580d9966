WITH ranked AS (
    SELECT driver_name, avg(calculated_points) AS avg_points,
           rank() OVER (ORDER BY avg(calculated_points) DESC) AS driver_rank
    FROM scored_final GROUP BY driver_name HAVING count(*) >= 50)
SELECT race_year, driver_name, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM scored_final
WHERE driver_name IN (SELECT driver_name FROM ranked WHERE driver_rank <= 10 AND avg_points >= 9)
GROUP BY ALL ORDER BY race_year, avg_points DESC
