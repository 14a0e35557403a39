SELECT airports.*, num_flights, avg_delay
FROM airports JOIN {{origin_delay_stats}} ON iata = origin AND iata <> ''
