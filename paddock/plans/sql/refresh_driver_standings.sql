SELECT * FROM driver_standings_final
