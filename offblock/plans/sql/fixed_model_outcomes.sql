SELECT flight_id, label, margin, 1 / (1 + exp(-margin)) AS probability,
       (margin > 0)::INT AS prediction,
       ['TN', 'FP', 'FN', 'TP'][1 + 2 * label + prediction] AS outcome
FROM {{rule_of_thumb_margins}}
