SELECT sk_id_curr, count(*) AS n_cards, coalesce(sum(paid), 0) AS instalments_paid
FROM (
    SELECT sk_id_curr, sk_id_prev, max(cnt_instalment_mature_cum) AS paid
    FROM {{table credit_card_balance}} WHERE sk_id_prev IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
