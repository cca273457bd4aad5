SELECT origin, sk_id_curr, amt_income_total / nullif(1 + cnt_children, 0) AS income_per_child
FROM {{result all_applications}}
