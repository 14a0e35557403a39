WITH judged AS (
    SELECT *,
           CASE WHEN origin || dest || flight_month || day_of_week || dep_hour IS NULL
                THEN 'incomplete'
                WHEN origin <> 'JFK' OR dest_index IS NULL THEN 'unknown_route'
                ELSE 'scored' END AS answer_status,
           CASE WHEN answer_status = 'scored'
                THEN dep_hour / 4 + distance / 1024 - 5 - dest_index / 16 END AS margin
    FROM scenarios LEFT JOIN {{destination_distances}} USING (dest)
)
SELECT scenario_id, answer_status, CASE WHEN margin IS NOT NULL THEN distance END AS distance,
       1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT AS prediction
FROM judged
