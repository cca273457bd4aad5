SELECT column_name, category, count(*) FILTER (origin = 'train') AS n_train,
    count(*) FILTER (origin = 'test') AS n_test, count(*) FILTER (target = 1) AS n_positive,
    n_positive / nullif(n_train, 0) AS positive_rate,
    positive_rate / (SELECT nullif(avg((target = 1)::INT), 0) FROM application_train) AS lift
FROM {{result application_cells}} GROUP BY column_name, category
