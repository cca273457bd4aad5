WITH statements AS {{table credit_card_balance}}, cards AS (
    SELECT sk_id_curr, sk_id_prev, max(cnt_instalment_mature_cum) AS instalments,
        count(*) FILTER (sk_dpd IS DISTINCT FROM 0) AS months_past_due
    FROM statements WHERE sk_id_prev IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
    SELECT sk_id_curr, count(sk_id_prev) AS no_loans1, avg(sk_dpd) AS avg_dpd,
        100 * count(*) FILTER (amt_payment_current < amt_inst_min_regularity) / count(*)
            AS percentage_missed_payments,
        100 * coalesce(sum(amt_drawings_atm_current), 0) / nullif(sum(amt_drawings_current), 0)
            AS cash_card_ratio,
        100 * coalesce(sum(amt_drawings_current), 0) / nullif(sum(cnt_drawings_current), 0) AS drawings_ratio
    FROM statements GROUP BY ALL
) LEFT JOIN (
    SELECT sk_id_curr, trunc(coalesce(sum(instalments), 0) / count(*))::BIGINT AS instalments_per_loan,
        avg(months_past_due) AS dpd_count
    FROM cards GROUP BY ALL
) USING (sk_id_curr)
