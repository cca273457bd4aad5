SELECT sk_id_curr, sk_id_prev, avg(COLUMNS('^(months_|amt_|cnt_|sk_dpd)'))
FROM {{table credit_card_balance}} WHERE sk_id_prev IS NOT NULL GROUP BY sk_id_curr, sk_id_prev
