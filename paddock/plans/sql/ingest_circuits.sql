SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(lat AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(lng, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(lng AS DOUBLE) END AS longitude,
       TRY_CAST(CASE WHEN regexp_full_match(alt, '[+-]?[0-9]+') THEN alt END AS INTEGER) AS altitude,
       'feed' AS data_source, file_date
FROM circuits_final
