WITH moves AS (
    SELECT n.raceId, n.driverId, n.lap, b.position AS before, n.position AS now
    FROM lap_times_final n
    JOIN lap_times_final b ON b.raceId = n.raceId AND b.driverId = n.driverId AND b.lap = n.lap - 1
    WHERE NOT EXISTS (SELECT 1 FROM pit_stops_final p WHERE p.raceId = n.raceId
                      AND p.driverId = n.driverId AND p.lap IN (n.lap - 1, n.lap))
),
passes AS (
    SELECT a.raceId, a.driverId AS winner, b.driverId AS loser
    FROM moves a JOIN moves b ON a.raceId = b.raceId AND a.lap = b.lap
    WHERE a.before > b.before AND a.now < b.now
)
SELECT c.raceId AS race_id, c.driverId AS driver_id,
       (SELECT count(*) FROM passes p WHERE p.raceId = c.raceId AND p.winner = c.driverId) AS made,
       (SELECT count(*) FROM passes p WHERE p.raceId = c.raceId AND p.loser = c.driverId) AS suffered
FROM (SELECT DISTINCT raceId, driverId FROM lap_times_final) c
