SELECT sk_id_curr, credit_type, count(*) AS n_credits,
    count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr) AS credit_share,
    avg(COLUMNS('^(days_.*|credit_day_overdue|amt_.*)$')) AS "\0_mean",
    coalesce(sum(COLUMNS('^amt_credit_sum(_debt|_limit)?$')), 0) AS "\0_sum",
    var_samp(days_credit) AS days_credit_var, max(amt_annuity) AS amt_annuity_max,
    coalesce(sum(cnt_credit_prolong), 0)::BIGINT AS cnt_credit_prolong_sum
FROM {{table bureau}} GROUP BY sk_id_curr, credit_type QUALIFY credit_type IS NOT NULL
