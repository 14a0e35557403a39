WITH services AS (
    SELECT origin, dest, carrier, count(*) AS n, avg(dep_delay) AS mean,
           count(*) OVER (PARTITION BY origin, dest) AS num_carriers,
           row_number() OVER (PARTITION BY origin, dest ORDER BY mean, n DESC, carrier) AS place
    FROM {{complete_flights}}
    GROUP BY origin, dest, carrier
)
SELECT origin, dest, a.num_carriers, a.carrier AS best_carrier, a.n AS best_flights,
       a.mean AS best_avg_delay, b.carrier AS next_carrier, b.mean AS next_avg_delay
FROM services a JOIN services b USING (origin, dest)
WHERE a.place = 1 AND b.place = 2
