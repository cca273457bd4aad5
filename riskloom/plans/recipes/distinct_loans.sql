SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS sk_id_prev_nunique FROM installments_payments GROUP BY ALL
