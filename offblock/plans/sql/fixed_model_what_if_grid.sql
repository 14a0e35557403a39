WITH questions AS (
    SELECT *, dep_hour / 4 + distance / 1024 - 5 - dest_index / 16 AS margin
    FROM {{destination_distances}}, range(1, 13) AS m(flight_month), range(8) AS w(day_of_week),
         range(24) AS h(dep_hour)
)
SELECT dest, flight_month, day_of_week, dep_hour, distance, 1 / (1 + exp(-margin)) AS probability,
       (margin > 0)::INT AS prediction
FROM questions
