WITH cells AS {{result previous_cells}}, slots AS (
    SELECT *, row_number() OVER (
        ORDER BY
            list_position(['name_contract_type', 'name_contract_status', 'loan_purpose', 'channel_type'], column_name),
            category NULLS LAST
    ) - 1 AS slot
    FROM (SELECT column_name, category FROM cells UNION SELECT column_name, NULL FROM cells)
)
SELECT sk_id_prev, cells.column_name, slot::INT AS slot,
    cells.column_name || '_' || coalesce(cells.category, 'nan') AS label
FROM cells JOIN slots ON cells.column_name = slots.column_name AND cells.category IS NOT DISTINCT FROM slots.category
