WITH laps AS (SELECT r.circuitId AS circuit_id, l.raceId AS race_id, r.year AS race_year,
                     l.driverId AS driver_id, l.lap, l.milliseconds
              FROM lap_times_final l JOIN races_final r ON r.raceId = l.raceId
              WHERE l.milliseconds IS NOT NULL)
SELECT * FROM laps WHERE milliseconds = (SELECT min(milliseconds) FROM laps x
                                         WHERE x.circuit_id = laps.circuit_id)
