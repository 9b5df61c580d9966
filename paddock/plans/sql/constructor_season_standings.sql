SELECT race_year, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC)
            AS INTEGER) AS rank
FROM (SELECT race_year, team, sum(points) AS total_points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM race_results_final WHERE team IS NOT NULL GROUP BY ALL)
