SELECT l.raceId AS race_id, l.driverId AS driver_id, min(l.lap) AS lap, l.milliseconds
FROM lap_times_final l
JOIN (SELECT raceId, min(milliseconds) AS m FROM lap_times_final GROUP BY raceId) b
  ON b.raceId = l.raceId AND b.m = l.milliseconds
GROUP BY l.raceId, l.driverId, l.milliseconds
