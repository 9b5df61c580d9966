SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds,
       'feed' AS data_source, file_date
FROM lap_times_final
