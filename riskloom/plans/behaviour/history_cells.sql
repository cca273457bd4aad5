SELECT 'bureau' AS table_name, sk_id_curr, column_name, category
FROM bureau UNPIVOT INCLUDE NULLS (category FOR column_name IN (credit_active, credit_currency, credit_type))
UNION ALL SELECT 'previous_application', sk_id_curr, column_name, category FROM {{result previous_cells}}
UNION ALL
SELECT 'pos_cash_balance', sk_id_curr, 'name_contract_status', name_contract_status FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance', sk_id_curr, 'name_contract_status', name_contract_status FROM credit_card_balance
