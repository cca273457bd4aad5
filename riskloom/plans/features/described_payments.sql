SELECT *, amt_payment / nullif(amt_instalment, 0) AS payment_perc, amt_instalment - amt_payment AS payment_diff,
    if(days_entry_payment > days_instalment, days_entry_payment - days_instalment, 0) AS dpd,
    if(days_instalment > days_entry_payment, days_instalment - days_entry_payment, 0) AS dbd
FROM {{table installments_payments}}
