SELECT *, row_number() OVER (ORDER BY debt DESC, sk_id_curr)::INT AS debt_rank
FROM {{result outside_debt}} QUALIFY debt_rank <= 50
