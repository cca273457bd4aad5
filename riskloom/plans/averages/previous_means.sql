SELECT sk_id_curr, avg(COLUMNS('^(amt|hour|rate|days|cnt)_')),
    avg((name_contract_status IS NOT DISTINCT FROM 'Approved')::INT) AS name_contract_status_approved,
    avg((name_contract_status IS NOT DISTINCT FROM 'Refused')::INT) AS name_contract_status_refused,
    count(*) AS nb_app
FROM {{table previous_application}} GROUP BY sk_id_curr
