SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS fastest_ms,
       max(lap) AS last_lap
FROM pit_stops_final GROUP BY ALL
