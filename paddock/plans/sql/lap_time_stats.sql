SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps, count(milliseconds) AS timed_laps,
       min(milliseconds) AS best_ms, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       avg(milliseconds) AS mean_ms, stddev_samp(milliseconds) AS stddev_ms
FROM lap_times_final GROUP BY ALL
