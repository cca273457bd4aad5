SELECT sk_id_prev,
    if(loan_purpose IS NULL, NULL, median(amt_credit) OVER (PARTITION BY loan_purpose)) AS purpose_median,
    amt_credit / nullif(purpose_median, 0) AS credit_to_median
FROM {{table previous_application}}
