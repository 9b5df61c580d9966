SELECT f.driver_id, r.circuitId AS circuit_id, count(*) AS starts,
       count(*) FILTER (WHERE f.position = 1) AS wins, sum(f.points) AS total_points,
       min(f.position) AS best_position
FROM race_results_final f JOIN races_final r ON r.raceId = f.race_id GROUP BY ALL
