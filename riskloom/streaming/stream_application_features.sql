WITH organizations AS (
    SELECT organization_type, rank() OVER (ORDER BY min(sk_id_curr)) - 1 AS code,
        median(amt_income_total) AS inc_by_org
    FROM {{table application_train}}
    WHERE code_gender IS DISTINCT FROM 'XNA' AND organization_type IS NOT NULL GROUP BY organization_type
)
SELECT sk_id_curr, coalesce(code, -1)::INT AS organization_code, inc_by_org,
    amt_credit / nullif(amt_annuity, 0) AS credit_to_annuity,
    list_avg([ext_source_1, ext_source_2, ext_source_3]) AS ext_sources_mean,
    buro_count, buro_debt_sum, instal_count, instal_dpd_mean
FROM {{table application_test}}
LEFT JOIN organizations USING (organization_type)
LEFT JOIN (
    SELECT sk_id_curr, count(*) AS buro_count, coalesce(sum(amt_credit_sum_debt), 0) AS buro_debt_sum
    FROM {{table bureau}} GROUP BY ALL
) USING (sk_id_curr)
LEFT JOIN {{result installment_features}} USING (sk_id_curr)
WHERE code_gender IS DISTINCT FROM 'XNA'
