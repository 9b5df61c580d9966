WITH scored AS (
    SELECT r.year, s.position, CAST(s.points AS DOUBLE) AS points, count(DISTINCT s.raceId) AS races
    FROM results_final s JOIN races_final r ON r.raceId = s.raceId
    WHERE s.position IS NOT NULL AND s.points IS NOT NULL
    GROUP BY ALL
),
scales AS (
    SELECT DISTINCT year AS scale_year, position,
           first_value(points) OVER (PARTITION BY year, position ORDER BY races DESC, points DESC) AS usual
    FROM scored
),
totals AS (
    SELECT r.year AS race_year, y.scale_year, s.driverId AS driver_id, sum(coalesce(c.usual, 0)) AS points
    FROM results_final s
    JOIN races_final r ON r.raceId = s.raceId
    CROSS JOIN (SELECT DISTINCT scale_year FROM scales) y
    LEFT JOIN scales c ON c.scale_year = y.scale_year AND c.position = s.position
    WHERE s.driverId IS NOT NULL
    GROUP BY ALL
),
best AS (
    SELECT * FROM totals QUALIFY rank() OVER (PARTITION BY race_year, scale_year ORDER BY points DESC) = 1
)
SELECT b.*, NOT EXISTS (SELECT 1 FROM best o WHERE o.race_year = b.race_year AND o.driver_id = b.driver_id
                        AND o.scale_year = b.race_year) AS changed
FROM best b
