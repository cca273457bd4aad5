SELECT sk_id_bureau, status, count(*) AS n_rows FROM bureau_balance WHERE status IS NOT NULL GROUP BY ALL
