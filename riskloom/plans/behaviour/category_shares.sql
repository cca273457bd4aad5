SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY table_name, sk_id_curr, column_name) AS share
FROM (SELECT *, count(*) AS n_rows FROM {{result history_cells}} GROUP BY ALL)
