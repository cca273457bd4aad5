SELECT sk_id_prev, amt_application / nullif(amt_credit, 0) AS asked_to_granted FROM {{table previous_application}}
