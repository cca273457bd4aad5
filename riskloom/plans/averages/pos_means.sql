SELECT sk_id_curr, count(sk_id_prev) AS sk_id_prev, avg(COLUMNS('^(months_balance|sk_dpd)')),
    avg((name_contract_status IS NOT DISTINCT FROM 'Active')::INT) AS name_contract_status_active,
    avg((name_contract_status IS NOT DISTINCT FROM 'Completed')::INT) AS name_contract_status_completed
FROM pos_cash_balance GROUP BY sk_id_curr
