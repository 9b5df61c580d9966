SELECT raceId AS race_id, driverId AS driver_id, CAST(median(milliseconds) AS DOUBLE) AS median_ms
FROM lap_times_final WHERE milliseconds IS NOT NULL GROUP BY ALL
