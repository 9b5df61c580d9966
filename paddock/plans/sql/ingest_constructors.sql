SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       'feed' AS data_source, file_date
FROM constructors_final
