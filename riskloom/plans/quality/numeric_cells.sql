WITH numbers AS (
    SELECT * EXCLUDE (
        name_contract_type, code_gender, flag_own_car, flag_own_realty, income_type, occupation_type,
        organization_type
    ) REPLACE (nullif(days_employed, 365243) AS days_employed)
    FROM {{table application_train}}
)
SELECT sk_id_curr, target, column_name, position, value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
JOIN (SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE application_train)) USING (column_name)
