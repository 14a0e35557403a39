-- The archive's complete flights with their scheduled hour and, if it is real, their date.
SELECT *, left(printf('%04d', crs_dep_time), 2)::INT AS dep_hour,
       CASE WHEN flight_year BETWEEN 1 AND 9999
            THEN TRY(make_date(flight_year, flight_month, day_of_month)) END AS flight_date
FROM (SELECT * FROM flights WHERE COLUMNS(* EXCLUDE (tail_num)) IS NOT NULL)
