WITH statements AS (
    SELECT * EXCLUDE (sk_id_prev, name_contract_status),
        (name_contract_status IS NOT DISTINCT FROM 'Active')::BIGINT AS name_contract_status_active,
        (name_contract_status IS NOT DISTINCT FROM 'Completed')::BIGINT AS name_contract_status_completed,
        (name_contract_status IS NULL)::BIGINT AS name_contract_status_nan
    FROM {{table credit_card_balance}}
)
SELECT sk_id_curr,
    max(COLUMNS(* EXCLUDE sk_id_curr)) AS "cc_\0_max",
    avg(COLUMNS(* EXCLUDE sk_id_curr)) AS "cc_\0_mean",
    var_samp(COLUMNS(* EXCLUDE sk_id_curr)) AS "cc_\0_var",
    coalesce(sum(COLUMNS('^(amt_|cnt_instalment).*')), 0) AS "cc_\0_sum",
    coalesce(sum(COLUMNS('^(months|cnt_drawings|sk_dpd|name).*')), 0)::BIGINT AS "cc_\0_sum",
    count(*) AS cc_count
FROM statements GROUP BY sk_id_curr
