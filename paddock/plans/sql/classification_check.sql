WITH driven AS (
    SELECT raceId, driverId, count(*) AS lap_rows,
           CASE WHEN count(milliseconds) = count(*) THEN CAST(sum(milliseconds) AS BIGINT) END AS lap_ms
    FROM lap_times_final GROUP BY ALL
),
checked AS (
    SELECT r.*, coalesce(d.lap_rows, 0) AS lap_rows, d.lap_ms
    FROM results_final r LEFT JOIN driven d ON d.raceId = r.raceId AND d.driverId = r.driverId
    WHERE r.raceId IN (SELECT raceId FROM driven)
),
placed AS (
    SELECT c.*, CASE WHEN c.position IS NOT NULL THEN 1 + (
        SELECT count(*) FROM checked o
        WHERE o.raceId = c.raceId AND o.position IS NOT NULL
          AND (o.lap_rows > c.lap_rows OR (o.lap_rows = c.lap_rows
               AND coalesce(o.lap_ms, 1e18) < coalesce(c.lap_ms, 1e18)))) END AS computed_position
    FROM checked c
),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN laps IS DISTINCT FROM lap_rows THEN 'laps' END,
        CASE WHEN milliseconds IS NOT NULL AND milliseconds IS DISTINCT FROM lap_ms THEN 'time' END,
        CASE WHEN position <> computed_position THEN 'position' END) AS failed
    FROM placed
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, computed_position,
       lap_rows, lap_ms, failed
FROM judged WHERE failed <> ''
