SELECT sk_id_bureau, min(months_balance) AS months_balance_min, max(months_balance) AS months_balance_max
FROM bureau_balance GROUP BY ALL
