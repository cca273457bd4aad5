SELECT origin, sk_id_curr, flag_phone, flag_email, COLUMNS('^flag_document_') FROM {{result all_applications}}
