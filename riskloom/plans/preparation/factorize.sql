WITH cells AS {{result previous_cells}}, codes AS (
    SELECT column_name, category, (rank() OVER (PARTITION BY column_name ORDER BY min(sk_id_prev)) - 1)::INT AS code
    FROM cells WHERE category IS NOT NULL GROUP BY column_name, category
)
SELECT * FROM (
    SELECT sk_id_prev, column_name, coalesce(code, -1) AS code FROM cells LEFT JOIN codes USING (column_name, category)
) PIVOT (max(code) FOR column_name IN ('name_contract_type', 'name_contract_status', 'loan_purpose', 'channel_type'))
