SELECT sk_id_curr, count(*) AS n_credits, count(*) FILTER (credit_active = 'Active') AS n_active,
    sum(coalesce(amt_credit_sum_debt, 0)) FILTER (credit_active = 'Active') AS active_debt,
    sum(coalesce(amt_credit_sum_overdue, 0)) FILTER (credit_active = 'Active') AS active_overdue
FROM {{result bureau_upsert}} GROUP BY ALL
