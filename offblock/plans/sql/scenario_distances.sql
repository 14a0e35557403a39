SELECT scenario_id, origin, dest, 2007::BIGINT AS flight_year, flight_month,
       2::BIGINT AS day_of_month, day_of_week, dep_hour, trunc(avg_distance)::BIGINT AS distance
FROM scenarios JOIN {{route_delay_stats}} USING (origin, dest)
