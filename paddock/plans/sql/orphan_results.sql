SELECT f.resultId AS result_id, f.raceId AS race_id, f.driverId AS driver_id,
       f.constructorId AS constructor_id,
       concat_ws(',', CASE WHEN r.raceId IS NULL THEN 'race' END,
                 CASE WHEN r.raceId IS NOT NULL AND c.circuitId IS NULL THEN 'circuit' END,
                 CASE WHEN d.driverId IS NULL THEN 'driver' END,
                 CASE WHEN t.constructorId IS NULL THEN 'constructor' END) AS missing
FROM results_final f
LEFT JOIN races_final r ON r.raceId = f.raceId
LEFT JOIN circuits_final c ON c.circuitId = r.circuitId
LEFT JOIN drivers_final d ON d.driverId = f.driverId
LEFT JOIN constructors_final t ON t.constructorId = f.constructorId
WHERE r.raceId IS NULL OR c.circuitId IS NULL OR d.driverId IS NULL OR t.constructorId IS NULL
