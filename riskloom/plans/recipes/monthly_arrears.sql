SELECT 'pos_cash_balance' AS table_name, sk_id_curr, sk_id_prev, months_balance, sk_dpd FROM pos_cash_balance
UNION ALL SELECT 'credit_card_balance', sk_id_curr, sk_id_prev, months_balance, sk_dpd FROM credit_card_balance
