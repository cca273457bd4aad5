WITH valid AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed),
        row_number() OVER (ORDER BY origin DESC, sk_id_curr) AS position,
        list_value(*COLUMNS('^flag_document_')) AS documents,
        [ext_source_1, ext_source_2, ext_source_3] AS scores,
        coalesce(flag_phone, 0) + coalesce(flag_email, 0) AS contacts,
        CASE flag_own_car WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END
            + CASE flag_own_realty WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS owned
    FROM {{result all_applications}}
    WHERE code_gender IS DISTINCT FROM 'XNA'
), first_seen AS (
    SELECT *,
        if(code_gender IS NULL, NULL, min(position) OVER (PARTITION BY code_gender)) AS gender_seen,
        if(flag_own_car IS NULL, NULL, min(position) OVER (PARTITION BY flag_own_car)) AS car_seen,
        if(flag_own_realty IS NULL, NULL, min(position) OVER (PARTITION BY flag_own_realty)) AS realty_seen
    FROM valid
)
SELECT origin, sk_id_curr, target,
    if(gender_seen IS NULL, -1, dense_rank() OVER (ORDER BY gender_seen) - 1)::INT AS code_gender,
    if(car_seen IS NULL, -1, dense_rank() OVER (ORDER BY car_seen) - 1)::INT AS flag_own_car,
    if(realty_seen IS NULL, -1, dense_rank() OVER (ORDER BY realty_seen) - 1)::INT AS flag_own_realty,
    COLUMNS('^(cnt_|amt_|days_|own_car|flag_phone|flag_email|region_|ext_source_|totalarea_|obs_)'),
    COLUMNS('^flag_document_([3-9]|11|18)$'),
    amt_credit / nullif(amt_annuity, 0) AS new_credit_to_annuity_ratio,
    amt_annuity / nullif(amt_credit, 0) AS new_annuity_to_credit_ratio,
    amt_credit / nullif(amt_goods_price, 0) AS new_credit_to_goods_ratio,
    if(list_count(documents) < 4, NULL, coalesce(list_kurtosis(documents), 0)) AS new_doc_ind_kurt,
    contacts AS new_communication_channels,
    contacts + owned AS new_live_ind_sum,
    owned AS new_car_realty_sum,
    amt_income_total / nullif(1 + cnt_children, 0) AS new_inc_per_child,
    amt_income_total / nullif(cnt_fam_members, 0) AS new_inc_per_person,
    if(organization_type IS NULL, NULL, median(amt_income_total) OVER (PARTITION BY organization_type))
        AS new_inc_by_org,
    days_employed / nullif(days_birth, 0) AS new_employ_to_birth_ratio,
    amt_annuity / nullif(1 + amt_income_total, 0) AS new_annuity_to_income_ratio,
    ext_source_1 * ext_source_2 * ext_source_3 AS new_sources_prod,
    list_avg(scores) AS new_ext_sources_mean,
    coalesce(list_stddev_samp(scores), avg(list_stddev_samp(scores)) OVER ()) AS new_scores_std,
    own_car_age / nullif(days_birth, 0) AS new_car_to_birth_ratio,
    own_car_age / nullif(days_employed, 0) AS new_car_to_employ_ratio,
    days_last_phone_change / nullif(days_birth, 0) AS new_phone_to_birth_ratio,
    days_last_phone_change / nullif(days_employed, 0) AS new_phone_to_employ_ratio,
    amt_credit / nullif(amt_income_total, 0) AS new_credit_to_income_ratio
FROM first_seen
