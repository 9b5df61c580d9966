-- Conflicting keys and repeats per delivery, shown here for results; the
-- other feeds follow the same pattern with their own key.
WITH d AS (SELECT DISTINCT * FROM results)
SELECT t.file_date, 'results' AS table_name, t.row_count,
       t.row_count - (SELECT count(*) FROM d WHERE d.file_date = t.file_date) AS repeated_rows,
       t.null_key_rows,
       (SELECT count(*) FROM (SELECT raceId, driverId FROM d
                              WHERE d.file_date = t.file_date AND raceId IS NOT NULL
                                AND driverId IS NOT NULL
                              GROUP BY ALL HAVING count(*) > 1)) AS conflicting_keys
FROM (SELECT file_date, count(*) AS row_count,
             count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL) AS null_key_rows
      FROM results GROUP BY file_date) t
