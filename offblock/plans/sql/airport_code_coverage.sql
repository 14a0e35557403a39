WITH f AS {{complete_flights}}
SELECT airport_code,
       (SELECT count(*) FROM f WHERE origin = airport_code) AS num_departures,
       (SELECT count(*) FROM f WHERE dest = airport_code) AS num_arrivals,
       (SELECT count(*) FROM airports WHERE iata = airport_code AND iata <> '') AS directory_rows,
       ['missing', 'matched', 'ambiguous'][1 + (
           SELECT least(count(*), 2) FROM airports WHERE iata = airport_code AND iata <> ''
       )] AS match_status
FROM (SELECT origin AS airport_code FROM f UNION SELECT dest FROM f)
