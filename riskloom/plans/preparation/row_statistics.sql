WITH measured AS (
    SELECT origin, sk_id_curr, list_filter(measures, lambda x: x IS NOT NULL) AS present
    FROM (SELECT origin, sk_id_curr, list_value(*COLUMNS('_avg$')) AS measures FROM {{result all_applications}})
)
SELECT origin, sk_id_curr, len(present)::INT AS n_present, coalesce(list_sum(present), 0) AS row_sum,
    if(n_present = 14, list_sum(present), NULL) AS strict_sum,
    if(n_present = 14, list_product(present), NULL) AS row_product,
    list_avg(present) AS row_mean, list_stddev_samp(present) AS row_std,
    CASE
        WHEN n_present < 4 THEN NULL
        WHEN list_min(present) = list_max(present) THEN 0
        ELSE list_kurtosis([x - present[1] FOR x IN present])
    END AS row_kurtosis
FROM measured
