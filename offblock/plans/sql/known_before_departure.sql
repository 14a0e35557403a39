WITH kept AS (
    SELECT *, due - 60 AS cutoff, due + dep_delay AS departed, (dep_delay > 15)::INT AS label
    FROM {{scheduled_flights}}
)
SELECT f.flight_id, f.flight_year, f.label, f.dep_hour,
       count(*) FILTER (o.departed >= f.cutoff - 180) AS num_recent,
       coalesce(avg(o.label) FILTER (o.departed >= f.cutoff - 180), 0) AS recent_share,
       count(*) FILTER (o.dest = f.dest) AS num_route,
       coalesce(avg(o.label) FILTER (o.dest = f.dest), 0) AS route_share
FROM kept f
LEFT JOIN kept o ON o.origin = f.origin AND o.flight_id <> f.flight_id
                AND o.departed >= f.cutoff - 28 * 1440 AND o.departed < f.cutoff
GROUP BY ALL
