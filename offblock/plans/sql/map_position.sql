-- Where the map shows the lat and lng of the row that this is joined to laterally.
SELECT CASE WHEN abs(lat) < 90 THEN 6370997 * radians(lng + 130) END AS x,
       CASE WHEN abs(lat) < 90 AND lng IS NOT NULL
            THEN 6370997 * (ln(tan(pi() / 4 + radians(lat) / 2))
                            - ln(tan(pi() / 4 + radians(22) / 2))) END AS y
