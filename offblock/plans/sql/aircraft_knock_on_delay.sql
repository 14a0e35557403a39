WITH once AS (
    SELECT * EXCLUDE (flight_id), min(flight_id) AS flight_id
    FROM {{complete_flights}} WHERE tail_num <> '' GROUP BY ALL
), legs AS (
    SELECT *, row_number() OVER rotation AS leg, lag(dep_delay) OVER rotation AS prev_delay,
           first(flight_id) OVER rotation AS day_id
    FROM once
    WINDOW rotation AS (PARTITION BY tail_num, flight_year, flight_month, day_of_month
                        ORDER BY crs_dep_time, flight_id)
)
SELECT f.flight_id, f.tail_num, f.dep_delay, f.leg::INT AS leg_number, f.prev_delay,
       arg_min(r.flight_id, r.leg) AS root_flight_id, arg_min(r.origin, r.leg) AS root_origin,
       count(*)::INT AS run_length, TRY_CAST(sum(r.dep_delay) AS BIGINT) AS run_delay
FROM legs f JOIN legs r ON f.day_id = r.day_id AND r.leg <= f.leg
WHERE NOT EXISTS (SELECT * FROM legs p
                  WHERE p.day_id = f.day_id AND p.leg BETWEEN r.leg AND f.leg AND p.dep_delay <= 15)
GROUP BY ALL
