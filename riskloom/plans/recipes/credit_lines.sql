SELECT sk_id_bureau, amt_credit_sum_debt + amt_credit_sum_limit AS credit_line FROM {{table bureau}}
