WITH ratios AS (
    SELECT sk_id_curr, CASE
        WHEN amt_instalment <> 0 THEN amt_payment / amt_instalment
        WHEN amt_instalment = 0 AND amt_payment > 0 THEN 'inf'::DOUBLE
        WHEN amt_instalment = 0 AND amt_payment < 0 THEN '-inf'::DOUBLE
    END AS perc
    FROM {{table installments_payments}}
)
SELECT sk_id_curr, count(*) AS n_rows, count(*) FILTER (isinf(perc)) AS n_infinite,
    count(*) - count(perc) AS n_missing, max(perc) AS perc_max, min(perc) AS perc_min,
    nullif(sum(perc) / count(perc), 'nan'::DOUBLE) AS perc_mean
FROM ratios GROUP BY ALL
