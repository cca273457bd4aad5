SELECT origin, sk_id_curr, if(list_count(flags) < 4, NULL, coalesce(list_kurtosis(flags), 0)) AS kurtosis
FROM (SELECT origin, sk_id_curr, list_value(*COLUMNS('^flag_document_')) AS flags FROM {{result all_applications}})
