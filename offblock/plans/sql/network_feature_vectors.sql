WITH f AS {{complete_flights}}, d AS (
    SELECT dest, 5 + row_number() OVER (ORDER BY count(*) DESC, dest) AS slot FROM f GROUP BY dest
), o AS (
    SELECT origin,
           (SELECT max(slot) FROM d) + row_number() OVER (ORDER BY count(*) DESC, origin) AS slot
    FROM f GROUP BY origin
), entries AS (
    SELECT flight_id, dep_delay, [0, 1, 2, 3, 4, 5, d.slot, o.slot]::INT[] AS s,
           [flight_year, flight_month, day_of_month, day_of_week, dep_hour, distance, 1,
            1]::DOUBLE[] AS v
    FROM f JOIN d USING (dest) JOIN o USING (origin)
)
SELECT flight_id, (dep_delay > 15)::DOUBLE AS label,
       (SELECT max(slot) + 1 FROM o)::INT AS num_features,
       [s[i] FOR i IN range(1, 9) IF v[i] <> 0] AS feature_slots,
       [x FOR x IN v IF x <> 0] AS feature_values
FROM entries
