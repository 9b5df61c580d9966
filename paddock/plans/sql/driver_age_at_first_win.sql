WITH w AS (SELECT driver_id, min((race_date, race_id)) AS first FROM race_results_final
           WHERE position = 1 GROUP BY driver_id),
d AS (SELECT driverId, CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            THEN TRY_CAST(dob AS DATE) END AS birth_date FROM drivers_final)
SELECT w.driver_id, w.first[1] AS first_win_date, w.first[2] AS first_win_race, d.birth_date,
       CAST(date_part('year', age(w.first[1], d.birth_date)) AS INTEGER) AS age_years
FROM w LEFT JOIN d ON d.driverId = w.driver_id
