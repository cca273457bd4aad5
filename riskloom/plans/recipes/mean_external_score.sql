SELECT origin, sk_id_curr, list_avg([ext_source_1, ext_source_2, ext_source_3]) AS mean_score
FROM {{result all_applications}}
