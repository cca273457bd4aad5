SELECT sk_id_curr, count(*) AS n_rows, median(amt_payment) AS payment_median,
    median(amt_instalment) AS instalment_median, median(days_entry_payment - days_instalment) AS delay_median
FROM {{table installments_payments}} GROUP BY ALL
