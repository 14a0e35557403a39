-- The distance follows from the straight chord between two points on the unit sphere.
WITH points AS (
    SELECT iata, [cos(radians(lat)) * cos(radians(lng)), cos(radians(lat)) * sin(radians(lng)),
                  sin(radians(lat))] AS xyz
    FROM {{primary_airports}}
    WHERE abs(lat) <= 90 AND abs(lng) <= 180
), routes AS (
    SELECT origin, dest, count(*) AS traffic, min(distance) AS min_distance,
           max(distance) AS max_distance, avg(distance) AS avg_distance
    FROM {{complete_flights}} GROUP BY ALL
)
SELECT routes.*,
       CASE WHEN o.iata IS NOT NULL AND d.iata IS NOT NULL
            THEN 2 * asin(least(list_distance(o.xyz, d.xyz) / 2, 1)) * 6370997 / 1609.344
       END AS great_circle_miles
FROM routes LEFT JOIN points o ON origin = o.iata LEFT JOIN points d ON dest = d.iata
