SELECT race_year, count(*) AS drivers FROM driver_standings_final
GROUP BY ALL ORDER BY race_year DESC LIMIT 5
