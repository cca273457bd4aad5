SELECT sk_id_prev, var_samp(amt_payment) AS amt_payment_var, stddev_samp(amt_payment) AS amt_payment_std
FROM {{table installments_payments}} WHERE sk_id_prev IS NOT NULL GROUP BY ALL
