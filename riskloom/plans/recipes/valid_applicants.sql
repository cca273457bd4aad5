SELECT origin, sk_id_curr, code_gender FROM {{result all_applications}} WHERE code_gender IS DISTINCT FROM 'XNA'
