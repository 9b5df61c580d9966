SELECT * FROM driver_standings_final WHERE race_year = 2020 ORDER BY rank, driver_name
