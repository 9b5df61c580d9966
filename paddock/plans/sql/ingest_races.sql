SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name AS race_name,
       date, time,
       CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN date + CAST(time AS TIME) END AS race_timestamp,
       'feed' AS data_source, file_date
FROM races_final
