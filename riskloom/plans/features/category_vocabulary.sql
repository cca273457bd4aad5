WITH cells AS (
    SELECT 'application' AS table_name, column_name, category FROM {{result application_cells}}
    UNION ALL SELECT 'bureau_balance', 'status', status FROM bureau_balance
    UNION ALL SELECT table_name, column_name, category FROM {{result history_cells}}
), counted AS (
    SELECT table_name, column_name, category, count(*) AS n_rows FROM cells WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, NULL, count(*) - count(category) FROM cells GROUP BY ALL
)
SELECT table_name, column_name,
    (rank() OVER (PARTITION BY table_name, column_name ORDER BY category NULLS LAST) - 1)::INT AS slot,
    category, n_rows
FROM counted
