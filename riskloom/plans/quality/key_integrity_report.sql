WITH loan_rows AS (
    SELECT 'pos_cash_balance' AS child_table, sk_id_curr, sk_id_prev FROM pos_cash_balance
    UNION ALL SELECT 'installments_payments', sk_id_curr, sk_id_prev FROM installments_payments
    UNION ALL SELECT 'credit_card_balance', sk_id_curr, sk_id_prev FROM credit_card_balance
), children AS (
    SELECT child_table, 'sk_id_prev' AS child_column, sk_id_prev AS id, sk_id_curr AS holder FROM loan_rows
    UNION ALL SELECT child_table, 'sk_id_curr', sk_id_curr, NULL FROM loan_rows
    UNION ALL SELECT 'bureau', 'sk_id_curr', sk_id_curr, NULL FROM bureau
    UNION ALL SELECT 'previous_application', 'sk_id_curr', sk_id_curr, NULL FROM previous_application
    UNION ALL SELECT 'bureau_balance', 'sk_id_bureau', sk_id_bureau, NULL FROM bureau_balance
), parents AS (
    SELECT 'sk_id_prev' AS child_column, sk_id_prev AS id, sk_id_curr AS true_holder FROM previous_application
    UNION SELECT 'sk_id_bureau', sk_id_bureau, sk_id_curr FROM bureau
    UNION SELECT 'sk_id_curr', sk_id_curr, sk_id_curr FROM {{result all_applications}}
), per_key AS (
    SELECT child_table, child_column, id, count(*) AS n, id IS NOT NULL AND count(true_holder) = 0 AS orphan,
        count(*) FILTER (holder <> true_holder) AS strays
    FROM children LEFT JOIN parents USING (child_column, id) GROUP BY child_table, child_column, id
)
SELECT child_table, child_column, sum(n)::BIGINT AS n_rows, sum(if(id IS NULL, n, 0))::BIGINT AS n_null,
    sum(if(orphan, n, 0))::BIGINT AS n_orphan_rows, count(*) FILTER (orphan) AS n_orphan_keys,
    if(child_column = 'sk_id_prev', sum(strays), NULL)::BIGINT AS n_other_owner,
    max(if(id IS NULL, 0, n)) AS max_rows_per_key
FROM per_key GROUP BY child_table, child_column
