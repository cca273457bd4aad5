SELECT * FROM {{table installments_payments}}
LEFT JOIN (SELECT sk_id_prev, name_contract_type FROM previous_application) USING (sk_id_prev)
