SELECT p.raceId AS race_id, p.driverId AS driver_id, p.stop, p.lap, l.milliseconds AS lap_ms,
       m.median_ms, l.milliseconds - m.median_ms AS loss_ms
FROM pit_stops_final p
LEFT JOIN lap_times_final l ON l.raceId = p.raceId AND l.driverId = p.driverId AND l.lap = p.lap
LEFT JOIN (SELECT raceId, driverId, median(milliseconds) AS median_ms FROM lap_times_final GROUP BY ALL) m
  ON m.raceId = p.raceId AND m.driverId = p.driverId
