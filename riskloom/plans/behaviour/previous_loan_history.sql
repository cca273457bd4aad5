SELECT * EXCLUDE amt_credit, paid_sum / nullif(amt_credit, 0) AS paid_to_credit
FROM (SELECT sk_id_prev, sk_id_curr, amt_credit FROM {{table previous_application}})
LEFT JOIN (
    SELECT sk_id_prev, count(*) AS instal_count, coalesce(sum(amt_payment), 0) AS paid_sum,
        max(dpd) AS instal_dpd_max
    FROM {{result described_payments}} GROUP BY ALL
) USING (sk_id_prev)
LEFT JOIN (
    SELECT sk_id_prev, count(*) AS pos_count, max(sk_dpd) AS pos_dpd_max, max(months_balance) AS pos_last_month
    FROM pos_cash_balance GROUP BY ALL
) USING (sk_id_prev)
LEFT JOIN (
    SELECT sk_id_prev, count(*) AS card_count, max(sk_dpd) AS card_dpd_max, avg(amt_balance) AS card_balance_mean
    FROM {{table credit_card_balance}} GROUP BY ALL
) USING (sk_id_prev)
