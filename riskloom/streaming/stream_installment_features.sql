SELECT * FROM {{result installment_features}}
