WITH winners AS (
    SELECT * FROM flight_corrections
    QUALIFY row_number() OVER (PARTITION BY flight_id
                               ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT * FROM flights WHERE flight_id NOT IN (SELECT flight_id FROM winners)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, withdrawn) FROM winners WHERE NOT withdrawn
