-- JFK's destinations with their number and their mean distance in whole miles.
SELECT dest, dest_index, trunc(avg(distance))::BIGINT AS distance
FROM {{complete_flights}} JOIN {{destination_index}} USING (dest)
WHERE origin = 'JFK'
GROUP BY ALL
