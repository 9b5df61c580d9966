SELECT race_id, race_year, race_name, race_date, driver_id, driver_name, team, race_time
FROM race_results_final WHERE position = 1
