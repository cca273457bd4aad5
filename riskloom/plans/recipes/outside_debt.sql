SELECT sk_id_curr, coalesce(sum(amt_credit_sum_debt), 0) AS debt FROM {{table bureau}} GROUP BY ALL
