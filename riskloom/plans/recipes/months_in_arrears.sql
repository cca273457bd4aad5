SELECT sk_id_curr, sk_id_prev, count(*) FILTER (sk_dpd IS DISTINCT FROM 0) AS n_months
FROM credit_card_balance WHERE sk_id_prev IS NOT NULL GROUP BY ALL
