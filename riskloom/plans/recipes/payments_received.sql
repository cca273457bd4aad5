SELECT sk_id_curr, count(amt_payment) AS amt_payment_count FROM {{table installments_payments}} GROUP BY ALL
