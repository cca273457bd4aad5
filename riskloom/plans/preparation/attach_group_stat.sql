SELECT sk_id_curr, sk_id_prev, num_instalment_number, amt_payment,
    count(DISTINCT sk_id_prev) OVER (PARTITION BY sk_id_curr) AS n_loans,
    coalesce(sum(amt_payment) OVER (PARTITION BY sk_id_curr), 0) AS applicant_paid,
    if(sk_id_prev IS NULL, NULL, max(num_instalment_number) OVER (PARTITION BY sk_id_curr, sk_id_prev))
        AS loan_last_number,
    100 * amt_payment / nullif(applicant_paid, 0) AS paid_percent
FROM {{table installments_payments}}
