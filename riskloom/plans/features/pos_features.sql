SELECT sk_id_curr,
    max(months_balance) AS pos_months_balance_max, avg(months_balance) AS pos_months_balance_mean,
    count(*) AS pos_months_balance_size,
    max(sk_dpd) AS pos_sk_dpd_max, avg(sk_dpd) AS pos_sk_dpd_mean,
    max(sk_dpd_def) AS pos_sk_dpd_def_max, avg(sk_dpd_def) AS pos_sk_dpd_def_mean,
    avg((name_contract_status IS NOT DISTINCT FROM 'Active')::INT) AS pos_name_contract_status_active_mean,
    avg((name_contract_status IS NOT DISTINCT FROM 'Completed')::INT)
        AS pos_name_contract_status_completed_mean,
    avg((name_contract_status IS NULL)::INT) AS pos_name_contract_status_nan_mean,
    count(*) AS pos_count
FROM pos_cash_balance GROUP BY ALL
