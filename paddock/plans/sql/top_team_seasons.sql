WITH ranked AS (
    SELECT team_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS team_rank
    FROM scored_final GROUP BY team_name HAVING count(*) >= 100)
SELECT race_year, team_name, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM scored_final
WHERE team_name IN (SELECT team_name FROM ranked WHERE team_rank <= 5)
GROUP BY ALL ORDER BY race_year, avg_points DESC
