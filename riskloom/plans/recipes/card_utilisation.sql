SELECT sk_id_curr, sk_id_prev, months_balance,
    100 * amt_balance / nullif(amt_credit_limit_actual, 0) AS percent_used
FROM {{table credit_card_balance}}
