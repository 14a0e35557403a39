-- The area follows from the mean rank of the delayed flights, as in the Mann-Whitney test.
WITH ranked AS (
    SELECT margin, label,
           rank() OVER (ORDER BY margin) + (count(*) OVER (PARTITION BY margin) - 1) / 2 AS place,
           sum(label) OVER (ORDER BY margin DESC)::BIGINT AS tp,
           sum(1 - label) OVER (ORDER BY margin DESC)::BIGINT AS fp
    FROM {{rule_of_thumb_margins}}
), overall AS (
    SELECT nullif(max(tp), 0) AS p, nullif(max(fp), 0) AS n, sum(place * label) AS places
    FROM ranked
)
SELECT DISTINCT margin AS min_margin, tp, fp, tp / (tp + fp) AS precision_rate,
       tp / p AS recall_rate, fp / n AS false_alarm_rate, (places - p * (p + 1) / 2) / p / n AS auc
FROM ranked, overall
