WITH listed AS (
    SELECT driverId AS driver_id, file_date, min(nationality) AS new_nationality
    FROM drivers GROUP BY ALL
),
pairs AS (
    SELECT *, lag(file_date) OVER earlier AS previous_file_date,
           lag(new_nationality) OVER earlier AS old_nationality
    FROM listed WINDOW earlier AS (PARTITION BY driver_id ORDER BY file_date)
)
SELECT driver_id, file_date, previous_file_date, old_nationality, new_nationality,
       coalesce(lower(regexp_replace(old_nationality, '\s', '', 'g'))
                = lower(regexp_replace(new_nationality, '\s', '', 'g')), false) AS format_only
FROM pairs
WHERE previous_file_date IS NOT NULL AND old_nationality IS DISTINCT FROM new_nationality
