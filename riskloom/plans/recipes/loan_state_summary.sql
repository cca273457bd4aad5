SELECT sk_id_curr, max(COLUMNS('^(months|sk_dpd).*')) AS "\0_max",
    avg(COLUMNS('^(months|sk_dpd).*')) AS "\0_mean", var_samp(COLUMNS('^(months|sk_dpd).*')) AS "\0_var",
    coalesce(sum(COLUMNS('^(months|sk_dpd).*')), 0)::BIGINT AS "\0_sum"
FROM pos_cash_balance GROUP BY sk_id_curr
