SELECT sk_id_curr, sk_id_prev,
    avg(if(amt_payment_current < amt_inst_min_regularity, 100, 0)) AS percent_missed
FROM {{table credit_card_balance}} WHERE sk_id_prev IS NOT NULL GROUP BY ALL
