SELECT origin, sk_id_curr, target, ext_source_2, column_name, category
FROM {{result all_applications}} UNPIVOT INCLUDE NULLS (category FOR column_name IN (
    name_contract_type, code_gender, flag_own_car, flag_own_realty, income_type, occupation_type,
    organization_type
))
