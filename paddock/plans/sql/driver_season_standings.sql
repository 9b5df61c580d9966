SELECT race_year, driver_name, driver_nationality, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC)
            AS INTEGER) AS rank
FROM (SELECT race_year, driver_name, driver_nationality, sum(points) AS total_points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM race_results_final
      WHERE driver_name IS NOT NULL AND driver_nationality IS NOT NULL GROUP BY ALL)
