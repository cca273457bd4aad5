SELECT origin, sk_id_curr, trunc(amt_credit / nullif(amt_annuity, 0))::BIGINT AS whole_annuities
FROM {{result all_applications}}
