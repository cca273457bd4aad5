SELECT sk_id_bureau, sk_id_curr, COLUMNS(* EXCLUDE (sk_id_bureau, sk_id_curr)) AS "buro_\0" FROM {{table bureau}}
