WITH doubles AS (
    SELECT origin, sk_id_curr, COLUMNS('^(cnt_fam|amt_|days_last|own_car|ext_source|obs_)|_(avg|mode|medi)$')
    FROM {{result all_applications}}
), filled AS (
    SELECT origin, sk_id_curr, list_count(list_value(*COLUMNS(* EXCLUDE (origin, sk_id_curr)))) AS present_before,
        coalesce(COLUMNS(* EXCLUDE (origin, sk_id_curr)), avg(COLUMNS(* EXCLUDE (origin, sk_id_curr))) OVER ())
    FROM doubles
)
SELECT * EXCLUDE present_before,
    (list_count(list_value(*COLUMNS(* EXCLUDE (origin, sk_id_curr, present_before)))) - present_before)::INT
        AS n_filled
FROM filled
