SELECT sk_id_curr, origin, code_gender, COLUMNS('^flag_own_|_type$') FROM {{result all_applications}}
