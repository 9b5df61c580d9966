SELECT team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM scored_final GROUP BY team_name HAVING count(*) >= 100 ORDER BY total_points DESC
