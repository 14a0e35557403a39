WITH clocks AS (
    SELECT *, [t BETWEEN 0 AND 2400 AND t % 100 <= 59
               FOR t IN [dep_time, crs_dep_time, arr_time, crs_arr_time]] AS good
    FROM {{complete_flights}}
), failures AS (
    SELECT flight_id, unnest([
        CASE WHEN flight_date IS NULL THEN 'bad_date' END,
        CASE WHEN isodow(flight_date) <> day_of_week THEN 'wrong_weekday' END,
        CASE WHEN list_contains(good, false) THEN 'bad_clock' END,
        CASE WHEN good[1] AND good[2]
                  AND (dep_time::HUGEINT // 100 * 60 + dep_time % 100 - crs_dep_time // 100 * 60
                       - crs_dep_time % 100 - dep_delay) % 1440 <> 0 THEN 'delay_mismatch' END,
        CASE WHEN NOT (origin SIMILAR TO '[A-Z]{3}' AND dest SIMILAR TO '[A-Z]{3}')
             THEN 'bad_code' END,
        CASE WHEN origin = dest THEN 'same_airport' END,
        CASE WHEN distance <= 0 THEN 'bad_distance' END]) AS check_name
    FROM clocks
)
SELECT check_name, (SELECT count(*) FROM clocks) AS num_checked, count(flight_id) AS num_failed,
       min(flight_id) AS first_flight_id
FROM unnest(['bad_date', 'wrong_weekday', 'bad_clock', 'delay_mismatch', 'bad_code',
             'same_airport', 'bad_distance']) AS checks(check_name)
LEFT JOIN failures USING (check_name)
GROUP BY check_name
