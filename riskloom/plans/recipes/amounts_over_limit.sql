SELECT sk_id_curr, sk_id_prev, months_balance,
    if(amt_balance > amt_credit_limit_actual, amt_balance - amt_credit_limit_actual, 0) AS over_limit
FROM {{table credit_card_balance}}
