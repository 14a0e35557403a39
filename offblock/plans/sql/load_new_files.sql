SELECT file_name, 1 AS loaded_in_run, count(*) FILTER (is_valid) AS num_flights,
       count(DISTINCT (flight_year, flight_month)) FILTER (is_valid) AS num_months,
       TRY_CAST(coalesce(sum(dep_delay) FILTER (is_valid), 0) AS BIGINT) AS total_delay
FROM {{typed_lines}}
GROUP BY file_name
