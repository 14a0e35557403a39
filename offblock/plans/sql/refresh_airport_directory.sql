WITH edition AS (
    SELECT * EXCLUDE (line_id) FROM {{load_airport_file}}
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY line_id DESC) = 1
), same AS (
    SELECT * FROM edition INTERSECT SELECT * FROM airports
)
SELECT *, CASE WHEN airport_id IN (SELECT airport_id FROM same) THEN 'unchanged'
               WHEN airport_id IN (SELECT airport_id FROM airports) THEN 'updated'
               ELSE 'inserted' END AS change_kind
FROM edition
UNION ALL
SELECT *, 'retained' FROM airports WHERE airport_id NOT IN (SELECT airport_id FROM edition)
