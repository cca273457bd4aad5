WITH periods AS (
    SELECT sk_id_curr, span, count(*) AS count, avg(dpd) AS dpd_mean, max(dpd) AS dpd_max,
        coalesce(sum(payment_diff), 0) AS payment_diff_sum, coalesce(sum(amt_payment), 0) AS amt_payment_sum
    FROM (SELECT *, unnest([0, 730, 365, 90]) AS span FROM {{result described_payments}})
    WHERE span = 0 OR days_instalment >= -span GROUP BY ALL
)
SELECT *, d365_dpd_mean - all_dpd_mean AS dpd_trend
FROM (SELECT sk_id_curr, COLUMNS('^[^s].*') AS "all_\0" FROM periods WHERE span = 0)
LEFT JOIN (SELECT sk_id_curr, COLUMNS('^[^s].*') AS "d730_\0" FROM periods WHERE span = 730) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, COLUMNS('^[^s].*') AS "d365_\0" FROM periods WHERE span = 365) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, COLUMNS('^[^s].*') AS "d90_\0" FROM periods WHERE span = 90) USING (sk_id_curr)
