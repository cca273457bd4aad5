SELECT * EXCLUDE (sk_id_curr, target) FROM {{table application_train}}
