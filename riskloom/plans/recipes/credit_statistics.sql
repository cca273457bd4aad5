SELECT credit_type, avg(COLUMNS('^(days_.*|credit_day_overdue|amt_.*)$')) AS "\0_mean",
    coalesce(sum(COLUMNS('^amt_credit_sum(_debt|_limit)?$')), 0) AS "\0_sum",
    var_samp(days_credit) AS days_credit_var, max(amt_annuity) AS amt_annuity_max,
    coalesce(sum(cnt_credit_prolong), 0)::BIGINT AS cnt_credit_prolong_sum
FROM {{table bureau}} WHERE credit_type IS NOT NULL GROUP BY credit_type
