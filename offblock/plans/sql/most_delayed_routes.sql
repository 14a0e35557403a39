SELECT origin,
       row_number() OVER (PARTITION BY origin ORDER BY r.avg_delay DESC, dest)::INT AS place,
       dest, traffic, r.avg_delay, o.avg_delay AS origin_avg_delay
FROM {{route_delay_stats}} r JOIN {{origin_delay_stats}} o USING (origin)
QUALIFY place <= 5
