SELECT * FROM {{result card_means}}
JOIN (SELECT sk_id_curr, COLUMNS('^[^s].*') AS "cc_bal_\0" FROM {{result card_measures}}) USING (sk_id_curr)
