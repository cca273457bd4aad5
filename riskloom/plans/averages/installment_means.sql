SELECT sk_id_curr, count(sk_id_prev) AS inst_sk_id_prev, avg(COLUMNS('^(num|days|amt)_.*')) AS "inst_\0"
FROM {{table installments_payments}} GROUP BY sk_id_curr
