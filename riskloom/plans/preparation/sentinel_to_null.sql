SELECT sk_id_prev, sk_id_curr, nullif(COLUMNS('^days_(first|last|termination)'), 365243),
    len(list_filter(list_value(*COLUMNS('^days_(first|last|termination)')), lambda day: day = 365243))::INT
        AS n_cleared
FROM {{table previous_application}}
