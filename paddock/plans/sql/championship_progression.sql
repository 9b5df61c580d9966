SELECT race_year, race_id, race_date, driver_id,
       sum(coalesce(points, 0)) OVER (PARTITION BY race_year, driver_id ORDER BY race_date, race_id
                                      ROWS UNBOUNDED PRECEDING) AS points_to_date
FROM race_results_final
