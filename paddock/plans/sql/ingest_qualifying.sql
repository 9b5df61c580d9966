SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, position, q1, q2, q3, 'feed' AS data_source, file_date
FROM qualifying_final
