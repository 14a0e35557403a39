-- The complete flights with a real date and scheduled time, and the minute when they were due.
SELECT *, (flight_date - DATE '1970-01-01')::HUGEINT * 1440
          + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS due
FROM {{complete_flights}}
WHERE flight_date IS NOT NULL AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 <= 59
