WITH marked AS (
    SELECT *, flight_id IN (SELECT flight_id FROM {{complete_flights}}) AS kept,
           dep_time IS NOT NULL AND dep_delay IS NOT NULL AS departed
    FROM flights
)
SELECT carrier, flight_year, flight_month, count(*) AS num_rows,
       count(*) FILTER (NOT departed) AS no_departure,
       count(*) FILTER (departed AND arr_time IS NULL) AS no_arrival,
       count(*) FILTER (departed AND arr_time IS NOT NULL AND NOT kept) AS other_incomplete,
       count(*) FILTER (kept) AS num_kept,
       count(*) FILTER (NOT kept AND dep_delay > 15) AS delays_lost,
       avg((NOT kept)::INT) AS lost_share
FROM marked
GROUP BY ALL
