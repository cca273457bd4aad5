SELECT * FROM {{table installments_payments}}
WHERE sk_id_curr IN (SELECT sk_id_curr FROM application_train WHERE target = 1)
