SELECT sk_id_curr, count(sk_id_prev) AS cc_bal_sk_id_prev,
    avg(COLUMNS('^(months_|amt_|cnt_|sk_dpd).*')) AS "cc_bal_\0",
    avg((name_contract_status IS NOT DISTINCT FROM 'Active')::INT) AS cc_bal_name_contract_status_active,
    avg((name_contract_status IS NOT DISTINCT FROM 'Completed')::INT) AS cc_bal_name_contract_status_completed
FROM {{table credit_card_balance}} GROUP BY sk_id_curr
