SELECT origin, sk_id_curr, coalesce(list_sum(list_value(*COLUMNS('^flag_document_'))), 0)::INT AS n_documents
FROM {{result all_applications}}
