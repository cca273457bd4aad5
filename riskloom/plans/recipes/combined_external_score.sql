SELECT origin, sk_id_curr, ext_source_1 * ext_source_2 * ext_source_3 AS product FROM {{result all_applications}}
