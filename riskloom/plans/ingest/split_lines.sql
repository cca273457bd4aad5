SELECT line_id, file_name,
    CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){16}') THEN list_transform(
        regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) END AS fields
FROM bureau_csv_lines WHERE line_no <> 1 AND raw_line <> ''
