WITH cells AS MATERIALIZED {{result numeric_cells}}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_pairs,
    nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b ON a.sk_id_curr = b.sk_id_curr AND a.position < b.position
GROUP BY ALL
