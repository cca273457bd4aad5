SELECT sk_id_prev, count(*) AS n_months FROM pos_cash_balance WHERE sk_id_prev IS NOT NULL GROUP BY ALL
