SELECT sk_id_curr, status, count(*) AS n_rows, count(*) FILTER (credit_active = 'Active') AS n_active_rows,
    min(months_balance) AS first_month, max(months_balance) AS last_month
FROM bureau_balance JOIN bureau USING (sk_id_bureau) WHERE status IS NOT NULL GROUP BY ALL
