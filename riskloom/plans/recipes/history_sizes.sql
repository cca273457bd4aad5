SELECT origin, sk_id_curr, n_credits, n_previous
FROM {{result all_applications}}
LEFT JOIN (SELECT sk_id_curr, count(*) AS n_credits FROM bureau GROUP BY ALL) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(*) AS n_previous FROM previous_application GROUP BY ALL) USING (sk_id_curr)
