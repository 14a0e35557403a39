SELECT carrier, origin, dest, count(*) AS approx_delayed,
       sum(count(*)) OVER ()::BIGINT AS total_delayed
FROM {{complete_flights}}
WHERE dep_delay > 15
GROUP BY carrier, origin, dest
QUALIFY 500 * approx_delayed >= total_delayed
