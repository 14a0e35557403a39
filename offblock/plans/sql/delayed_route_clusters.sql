WITH RECURSIVE late AS MATERIALIZED (
    SELECT flight_year, flight_month, origin, dest FROM {{complete_flights}}
    WHERE origin <> dest GROUP BY ALL HAVING avg(dep_delay) > 15
), links AS MATERIALIZED (
    SELECT * FROM late UNION SELECT flight_year, flight_month, dest, origin FROM late
), connected(flight_year, flight_month, airport_code, other) AS (
    SELECT flight_year, flight_month, origin, origin FROM links
    UNION
    SELECT flight_year, flight_month, airport_code, dest
    FROM connected JOIN links USING (flight_year, flight_month) WHERE other = origin
)
SELECT flight_year, flight_month, airport_code, min(other) AS cluster_code, count(*) AS cluster_size
FROM connected
GROUP BY ALL
