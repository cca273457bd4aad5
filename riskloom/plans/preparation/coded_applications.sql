WITH cells AS {{result application_cells}}, codes AS (
    SELECT column_name, category, (rank() OVER (PARTITION BY column_name ORDER BY min(sk_id_curr)) - 1)::INT AS known
    FROM cells WHERE origin = 'train' AND category IS NOT NULL GROUP BY column_name, category
)
SELECT origin, sk_id_curr,
    max(code) FILTER (column_name = 'name_contract_type') AS name_contract_type,
    max(code) FILTER (column_name = 'code_gender') AS code_gender,
    max(code) FILTER (column_name = 'flag_own_car') AS flag_own_car,
    max(code) FILTER (column_name = 'flag_own_realty') AS flag_own_realty,
    max(code) FILTER (column_name = 'income_type') AS income_type,
    max(code) FILTER (column_name = 'occupation_type') AS occupation_type,
    max(code) FILTER (column_name = 'organization_type') AS organization_type,
    (count(category) - count(known))::INT AS n_unseen
FROM (SELECT *, coalesce(known, -1) AS code FROM cells LEFT JOIN codes USING (column_name, category))
GROUP BY ALL
