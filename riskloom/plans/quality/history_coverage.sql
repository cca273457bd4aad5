WITH histories AS (
    SELECT 'bureau' AS table_name, sk_id_curr FROM bureau
    UNION ALL SELECT 'bureau_balance', sk_id_curr FROM bureau_balance JOIN bureau USING (sk_id_bureau)
    UNION ALL SELECT 'previous_application', sk_id_curr FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'installments_payments', sk_id_curr FROM installments_payments
    UNION ALL SELECT 'credit_card_balance', sk_id_curr FROM credit_card_balance
), asked AS (
    SELECT origin, sk_id_curr, target, unnest([
        'bureau', 'bureau_balance', 'previous_application', 'pos_cash_balance', 'installments_payments',
        'credit_card_balance'
    ]) AS table_name
    FROM {{result all_applications}}
)
SELECT origin, table_name, count(*) AS n_applications, count(n) AS n_covered,
    coalesce(sum(n), 0)::BIGINT AS n_history_rows, coalesce(max(n), 0) AS max_rows,
    avg((target = 1)::INT) FILTER (n IS NOT NULL) AS rate_covered,
    avg((target = 1)::INT) FILTER (n IS NULL) AS rate_uncovered
FROM asked LEFT JOIN (SELECT *, count(*) AS n FROM histories GROUP BY ALL) USING (table_name, sk_id_curr)
GROUP BY ALL
