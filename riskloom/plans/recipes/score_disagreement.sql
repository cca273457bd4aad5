SELECT origin, sk_id_curr, list_stddev_samp([ext_source_1, ext_source_2, ext_source_3]) AS score_std
FROM {{result all_applications}}
