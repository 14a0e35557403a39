SELECT o.airport_id AS origin_airport_id, d.airport_id AS dest_airport_id, origin,
       o.lat AS origin_lat, o.lng AS origin_lng, dest, d.lat AS dest_lat, d.lng AS dest_lng,
       traffic, avg_delay
FROM {{route_delay_stats}} JOIN airports o ON origin = o.iata JOIN airports d ON dest = d.iata
WHERE origin <> '' AND dest <> ''
