-- updated_date is stated only as present or absent: NULL exactly for rows
-- that no later delivery matched again.
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points,
       calculated_points, versions > 1 AS updated
FROM scored_final
