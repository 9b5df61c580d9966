WITH scored AS (
    SELECT r.year AS race_year, s.position, CAST(s.points AS DOUBLE) AS points,
           count(DISTINCT s.raceId) AS races
    FROM results_final s JOIN races_final r ON r.raceId = s.raceId
    WHERE s.position IS NOT NULL AND s.points IS NOT NULL
    GROUP BY ALL
),
usual AS (
    SELECT *, first_value(points) OVER (PARTITION BY race_year, position
                                        ORDER BY races DESC, points DESC) AS usual_points
    FROM scored
)
SELECT race_year, position, points, races, usual_points, points / nullif(usual_points, 0) AS ratio
FROM usual
