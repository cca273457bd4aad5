SELECT sk_id_curr,
    count(DISTINCT num_instalment_version) AS instal_num_instalment_version_nunique,
    max(COLUMNS('^(dpd|dbd|payment_.*|amt_.*|days_entry_payment)$')) AS "instal_\0_max",
    avg(COLUMNS('^(dpd|dbd|payment_.*|amt_.*|days_entry_payment)$')) AS "instal_\0_mean",
    stddev_samp(COLUMNS('^(dpd|dbd|payment_.*|amt_.*|days_entry_payment)$')) AS "instal_\0_std",
    min(COLUMNS('^(dpd|dbd|payment_.*|amt_.*)$')) AS "instal_\0_min",
    coalesce(sum(COLUMNS('^(dpd|dbd|amt_.*|days_entry_payment)$')), 0) AS "instal_\0_sum",
    var_samp(COLUMNS('^payment_.*')) AS "instal_\0_var",
    count(*) AS instal_count
FROM {{result described_payments}} GROUP BY sk_id_curr
