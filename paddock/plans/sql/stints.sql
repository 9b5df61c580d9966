SELECT l.raceId AS race_id, l.driverId AS driver_id, CAST(stint AS INTEGER) AS stint,
       min(l.lap) AS first_lap, max(l.lap) AS last_lap, count(*) AS laps,
       avg(l.milliseconds) AS mean_ms
FROM (SELECT l.*, 1 + (SELECT count(DISTINCT p.lap) FROM pit_stops_final p
                       WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap < l.lap) AS stint
      FROM lap_times_final l) l
GROUP BY ALL
