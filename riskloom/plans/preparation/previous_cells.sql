SELECT sk_id_prev, sk_id_curr, column_name, category
FROM previous_application UNPIVOT INCLUDE NULLS (
    category FOR column_name IN (name_contract_type, name_contract_status, loan_purpose, channel_type)
)
