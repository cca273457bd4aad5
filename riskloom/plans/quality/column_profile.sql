WITH cells AS (
    SELECT origin, column_name, cell.is_text, cell.text, if(cell.is_text, NULL, cell.text)::DOUBLE AS number
    FROM (
        SELECT origin,
            {'is_text': typeof(COLUMNS(* EXCLUDE origin)) = 'VARCHAR', 'text': COLUMNS(* EXCLUDE origin)::VARCHAR}
        FROM {{result all_applications}}
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE origin)))
    WHERE NOT (origin = 'test' AND column_name = 'target')
)
SELECT origin, column_name,
    CASE
        WHEN column_name = 'sk_id_curr' THEN 'key'
        WHEN column_name = 'target' THEN 'label'
        WHEN is_text THEN 'category'
        WHEN contains(column_name, 'flag_doc') THEN 'document'
        WHEN contains(column_name, 'flag_') THEN 'contact'
        ELSE 'number'
    END AS column_role,
    count(*) AS n_rows, count(*) - count(text) AS n_missing,
    if(is_text, count(DISTINCT text), count(DISTINCT number)) AS n_distinct,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM cells GROUP BY origin, column_name, is_text
