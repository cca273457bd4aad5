SELECT sk_id_curr, sk_id_prev, months_balance, name_contract_status,
    count(sk_id_prev) OVER (PARTITION BY sk_id_curr) AS n_loan_rows,
    nullif(count(name_contract_status) OVER (PARTITION BY name_contract_status), 0) AS n_status_rows
FROM pos_cash_balance
