SELECT origin, sk_id_curr, list_position(['N', 'Y'], flag_own_car) - 1 AS owns_car,
    list_position(['N', 'Y'], flag_own_realty) - 1 AS owns_realty
FROM {{result all_applications}}
