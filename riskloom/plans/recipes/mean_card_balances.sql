SELECT months_balance, avg(amt_balance) AS amt_balance, avg(amt_credit_limit_actual) AS amt_credit_limit_actual
FROM {{table credit_card_balance}} WHERE months_balance IS NOT NULL GROUP BY ALL
