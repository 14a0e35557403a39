WITH RECURSIVE legs AS MATERIALIZED (
    SELECT DISTINCT origin, dest FROM {{complete_flights}} WHERE origin <> dest
), reached(origin, dest, num_legs, first_stop) USING KEY (origin, dest) AS (
    SELECT origin, dest, 1, dest FROM legs
    UNION ALL
    SELECT r.origin, l.dest, r.num_legs + 1, min(r.first_stop)
    FROM reached r JOIN legs l ON r.dest = l.origin AND r.origin <> l.dest
    ANTI JOIN recurring.reached known ON known.origin = r.origin AND known.dest = l.dest
    GROUP BY ALL
)
SELECT * FROM reached
