SELECT sk_id_bureau, sk_id_curr, amt_credit_sum_debt FROM {{table bureau}} ORDER BY 3 DESC NULLS LAST, 1
