SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds,
       'feed' AS data_source, file_date
FROM pit_stops_final
