SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
       name.forename || ' ' || name.surname AS name,
       CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(dob AS DATE) END AS birth_date,
       nationality, 'feed' AS data_source, file_date
FROM drivers_final
