WITH f AS (
    SELECT [flight_year, flight_month, day_of_month, day_of_week, dep_hour, distance,
            dep_delay] AS v
    FROM {{complete_flights}} WHERE origin = 'JFK'
), variables AS (
    SELECT * FROM unnest(['flight_year', 'flight_month', 'day_of_month', 'day_of_week', 'dep_hour',
                          'distance', 'dep_delay']) WITH ORDINALITY AS named(name, i)
)
SELECT a.name AS variable_a, b.name AS variable_b, count(v) AS num_flights,
       CASE WHEN count(DISTINCT v[a.i]) > 1 AND count(DISTINCT v[b.i]) > 1
            THEN corr(v[a.i], v[b.i]) END AS correlation
FROM variables a JOIN variables b ON a.i < b.i LEFT JOIN f ON true
GROUP BY ALL
