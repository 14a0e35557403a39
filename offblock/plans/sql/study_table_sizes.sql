SELECT (SELECT count(*) FROM flights) AS stored_rows, count(*) AS complete_flights,
       count(*) FILTER (origin = 'JFK') AS jfk_flights, count(DISTINCT origin) AS num_origins,
       count(DISTINCT (origin, dest)) AS num_routes,
       (SELECT count(*) FROM {{airport_delay_details}}) AS located_origins,
       (SELECT count(*) FROM {{route_endpoints}}) AS located_routes,
       (SELECT max(num_flights) - min(num_flights) FROM {{airport_delay_details}}) AS traffic_range
FROM {{complete_flights}}
