SELECT c.raceId AS race_id, c.driverId AS driver_id, c.lap, c.position,
       p.position - c.position AS change
FROM lap_times_final c JOIN lap_times_final p
  ON p.raceId = c.raceId AND p.driverId = c.driverId AND p.lap = c.lap - 1
WHERE c.lap > 1 AND c.position IS NOT NULL AND p.position IS NOT NULL
