SELECT column_b AS column_name, arg_min(column_a, position) AS partner,
    arg_min(correlation, position) AS correlation, count(*)::INT AS n_partners
FROM {{result correlation_matrix}} AS pairs
JOIN (SELECT column_name AS column_a, row_number() OVER () AS position FROM (DESCRIBE application_train))
    USING (column_a)
WHERE abs(pairs.correlation) > 0.9 GROUP BY column_b
