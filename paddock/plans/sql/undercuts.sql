WITH stops AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops_final),
tries AS (
    SELECT a.raceId, a.driverId AS driver, b.driverId AS rival, s.lap,
           (SELECT min(n.lap) FROM stops n
            WHERE n.raceId = b.raceId AND n.driverId = b.driverId AND n.lap > s.lap) AS rival_lap
    FROM stops s
    JOIN lap_times_final a ON a.raceId = s.raceId AND a.driverId = s.driverId AND a.lap = s.lap - 1
    JOIN lap_times_final b ON b.raceId = s.raceId AND b.lap = s.lap - 1 AND b.position = a.position - 1
    WHERE NOT EXISTS (SELECT 1 FROM stops n WHERE n.raceId = b.raceId AND n.driverId = b.driverId
                      AND n.lap = s.lap)
),
spent AS (
    SELECT t.raceId, t.driver, t.rival, t.lap, l.driverId AS car,
           CASE WHEN count(l.milliseconds) = t.rival_lap - t.lap + 2 THEN sum(l.milliseconds) END AS ms
    FROM tries t JOIN lap_times_final l ON l.raceId = t.raceId AND l.driverId IN (t.driver, t.rival)
                                        AND l.lap BETWEEN t.lap AND t.rival_lap + 1
    GROUP BY t.raceId, t.driver, t.rival, t.lap, t.rival_lap, l.driverId
)
SELECT t.raceId AS race_id, t.driver AS driver_id, t.rival AS rival_id, t.lap AS stop_lap,
       t.rival_lap AS rival_stop_lap, a.position < b.position AS worked,
       CAST(sb.ms - sa.ms AS BIGINT) AS gain_ms
FROM tries t
JOIN lap_times_final a ON a.raceId = t.raceId AND a.driverId = t.driver AND a.lap = t.rival_lap + 1
JOIN lap_times_final b ON b.raceId = t.raceId AND b.driverId = t.rival AND b.lap = t.rival_lap + 1
LEFT JOIN spent sa ON sa.raceId = t.raceId AND sa.driver = t.driver AND sa.rival = t.rival
                   AND sa.lap = t.lap AND sa.car = t.driver
LEFT JOIN spent sb ON sb.raceId = t.raceId AND sb.driver = t.driver AND sb.rival = t.rival
                   AND sb.lap = t.lap AND sb.car = t.rival
WHERE t.rival_lap <= t.lap + 5 AND a.position IS NOT NULL AND b.position IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stops n WHERE n.raceId = t.raceId AND n.driverId = t.driver
                  AND n.lap BETWEEN t.lap + 1 AND t.rival_lap + 1)
  AND NOT EXISTS (SELECT 1 FROM stops n WHERE n.raceId = t.raceId AND n.driverId = t.rival
                  AND n.lap = t.rival_lap + 1)
