-- The stored state after applying every delivery in date order, stated
-- directly: per key, the row of the latest delivery that carries it (after
-- that delivery's duplicate rules), and snapshots as of each delivery.
-- DuckDB SQL over views named after the feeds. Used as common table
-- expressions by the reference queries beside it.
deliveries AS (
    SELECT DISTINCT file_date AS upto FROM (
        SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
        UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
        UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
        UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)
),
circuits_at AS (SELECT DISTINCT * FROM circuits),
races_at AS (SELECT DISTINCT * FROM races),
constructors_at AS (SELECT DISTINCT * FROM constructors),
drivers_at AS (SELECT DISTINCT * FROM drivers),
last_delivery AS (SELECT max(upto) AS upto FROM deliveries),
circuits_final AS (SELECT c.* FROM circuits_at c, last_delivery l WHERE c.file_date = l.upto),
races_final AS (SELECT r.* FROM races_at r, last_delivery l WHERE r.file_date = l.upto),
constructors_final AS (SELECT c.* FROM constructors_at c, last_delivery l WHERE c.file_date = l.upto),
drivers_final AS (SELECT d.* FROM drivers_at d, last_delivery l WHERE d.file_date = l.upto),
results_distinct AS (SELECT DISTINCT * FROM results),
results_batch AS (
    SELECT * EXCLUDE (lowest) FROM (
        SELECT *, min(resultId) OVER (PARTITION BY file_date, raceId, driverId) AS lowest
        FROM results_distinct)
    WHERE resultId = lowest
),
results_final AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn
        FROM results_batch)
    WHERE rn = 1
),
lap_times_final AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) AS rn
        FROM (SELECT DISTINCT * FROM lap_times))
    WHERE rn = 1
),
pit_stops_final AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) AS rn
        FROM (SELECT DISTINCT * FROM pit_stops))
    WHERE rn = 1
),
qualifying_final AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) AS rn
        FROM (SELECT DISTINCT * FROM qualifying))
    WHERE rn = 1
),
-- race_results: each delivery's batch widened with the snapshots of that delivery
race_results_source AS (
    SELECT b.raceId AS race_id, r.year AS race_year, r.name AS race_name, r.date AS race_date,
           c.location AS circuit_location, b.driverId AS driver_id,
           d.name.forename || ' ' || d.name.surname AS driver_name, d.number AS driver_number,
           d.nationality AS driver_nationality, t.name AS team, b.grid, b.fastestLap AS fastest_lap,
           b.time AS race_time, CAST(b.points AS DOUBLE) AS points, b.position, b.file_date
    FROM results_batch b
    JOIN races_at r ON r.raceId = b.raceId AND r.file_date = b.file_date
    JOIN circuits_at c ON c.circuitId = r.circuitId AND c.file_date = b.file_date
    JOIN drivers_at d ON d.driverId = b.driverId AND d.file_date = b.file_date
    JOIN constructors_at t ON t.constructorId = b.constructorId AND t.file_date = b.file_date
),
race_results_final AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) AS rn
        FROM race_results_source)
    WHERE rn = 1
),
-- race_results as it stood right after each delivery
race_results_versions AS (
    SELECT s.*, d.upto FROM race_results_source s JOIN deliveries d ON s.file_date <= d.upto
),
race_results_state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY upto, driver_id, race_id ORDER BY file_date DESC) AS rn
        FROM race_results_versions)
    WHERE rn = 1
),
touched_seasons AS (SELECT DISTINCT file_date AS upto, race_year FROM race_results_source),
driver_standings_at AS (
    SELECT upto, race_year, driver_name, driver_nationality, total_points, wins,
           CAST(rank() OVER (PARTITION BY upto, race_year
                             ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
    FROM (SELECT s.upto, s.race_year, driver_name, driver_nationality,
                 sum(points) AS total_points, count(*) FILTER (WHERE position = 1) AS wins
          FROM race_results_state s JOIN touched_seasons t ON t.upto = s.upto AND t.race_year = s.race_year
          WHERE driver_name IS NOT NULL AND driver_nationality IS NOT NULL
          GROUP BY ALL)
),
driver_standings_final AS (
    SELECT * EXCLUDE (rn, upto) FROM (
        SELECT *, row_number() OVER (PARTITION BY race_year, driver_name, driver_nationality
                                     ORDER BY upto DESC) AS rn
        FROM driver_standings_at)
    WHERE rn = 1
),
constructor_standings_at AS (
    SELECT upto, race_year, team, total_points, wins,
           CAST(rank() OVER (PARTITION BY upto, race_year
                             ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
    FROM (SELECT s.upto, s.race_year, team,
                 sum(points) AS total_points, count(*) FILTER (WHERE position = 1) AS wins
          FROM race_results_state s JOIN touched_seasons t ON t.upto = s.upto AND t.race_year = s.race_year
          WHERE team IS NOT NULL
          GROUP BY ALL)
),
constructor_standings_final AS (
    SELECT * EXCLUDE (rn, upto) FROM (
        SELECT *, row_number() OVER (PARTITION BY race_year, team ORDER BY upto DESC) AS rn
        FROM constructor_standings_at)
    WHERE rn = 1
),
-- scored top-ten rows per delivery, and the merged table: names and season
-- from the first delivery carrying the key, position and points from the last
scored_source AS (
    SELECT r.year AS race_year, t.name AS team_name, b.driverId AS driver_id,
           d.name.forename || ' ' || d.name.surname AS driver_name, b.raceId AS race_id,
           b.position, CAST(b.points AS DOUBLE) AS points, 11 - b.position AS calculated_points,
           b.file_date
    FROM results_batch b
    JOIN drivers_at d ON d.driverId = b.driverId AND d.file_date = b.file_date
    JOIN constructors_at t ON t.constructorId = b.constructorId AND t.file_date = b.file_date
    JOIN races_at r ON r.raceId = b.raceId AND r.file_date = b.file_date
    WHERE b.position BETWEEN 1 AND 10
),
scored_final AS (
    SELECT arg_min(race_year, file_date) AS race_year, arg_min(team_name, file_date) AS team_name,
           driver_id, arg_min(driver_name, file_date) AS driver_name, race_id,
           arg_max(position, file_date) AS position, arg_max(points, file_date) AS points,
           CAST(arg_max(calculated_points, file_date) AS INTEGER) AS calculated_points,
           count(*) AS versions
    FROM scored_source GROUP BY driver_id, race_id
)
