SELECT min_flights, airport_id, iata, lat, lng, num_flights
FROM {{airport_delay_details}}
JOIN unnest([60000, 6000, 600, 60]::BIGINT[]) AS thresholds(min_flights)
  ON num_flights > min_flights
WHERE iata <> 'HNL'
