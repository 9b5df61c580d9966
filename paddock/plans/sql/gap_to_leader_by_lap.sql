WITH cum AS (
    SELECT raceId, driverId, lap,
           sum(milliseconds) OVER w AS elapsed_ms, count(milliseconds) OVER w AS timed
    FROM lap_times_final WHERE lap >= 1
    WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap ROWS UNBOUNDED PRECEDING)
), ok AS (SELECT * FROM cum WHERE timed = lap)
SELECT raceId AS race_id, driverId AS driver_id, lap, CAST(elapsed_ms AS BIGINT) AS elapsed_ms,
       CAST(elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS BIGINT) AS gap_ms
FROM ok
