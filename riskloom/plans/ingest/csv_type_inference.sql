SELECT file_name, field_no::INT AS field_no, count(*) AS n_rows, count(*) - count(field) AS n_missing,
    count(*) FILTER (NOT regexp_full_match(field, '-?[0-9]{1,18}(\.[0-9]+)?')) AS n_text,
    CASE
        WHEN n_text > 0 THEN 'string'
        WHEN n_missing = 0 AND NOT bool_or(contains(field, '.')) THEN 'bigint'
        ELSE 'double'
    END AS inferred_type
FROM (
    SELECT file_name, unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no
    FROM {{result split_lines}}
)
GROUP BY file_name, field_no
