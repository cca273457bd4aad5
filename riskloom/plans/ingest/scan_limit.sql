WITH ids AS (
    SELECT 'application_train' AS table_name, sk_id_curr AS first_id FROM application_train
    UNION ALL SELECT 'application_test', sk_id_curr FROM application_test
    UNION ALL SELECT 'bureau', sk_id_bureau FROM bureau
    UNION ALL SELECT 'bureau_balance', sk_id_bureau FROM bureau_balance
    UNION ALL SELECT 'previous_application', sk_id_prev FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'installments_payments', sk_id_curr FROM installments_payments
    UNION ALL SELECT 'credit_card_balance', sk_id_curr FROM credit_card_balance
)
SELECT table_name, first_id, count(*) AS n_rows
FROM (SELECT * FROM ids QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY first_id) <= 10000)
GROUP BY ALL
