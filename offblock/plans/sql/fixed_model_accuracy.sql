SELECT carrier, count(*) FILTER (label = 1 AND margin > 0) AS tp,
       count(*) FILTER (label = 0 AND margin <= 0) AS tn,
       count(*) FILTER (label = 0 AND margin > 0) AS fp,
       count(*) FILTER (label = 1 AND margin <= 0) AS fn,
       (tp + tn) / greatest(count(*), 1) AS accuracy
FROM {{rule_of_thumb_margins}}
GROUP BY ROLLUP (carrier)
