WITH loans AS (
    SELECT sk_id_curr, sk_id_prev, count(*) AS n, max(dpd) AS worst, avg((dpd > 0)::INT) AS late
    FROM {{result described_payments}} WHERE sk_id_prev IS NOT NULL GROUP BY ALL
)
SELECT sk_id_curr, count(*) AS n_loans, count(*) FILTER (late > 0) AS n_late_loans, avg(n) AS rows_per_loan,
    sum(worst) AS worst_dpd_sum, avg(late) AS late_share_mean, max(late) AS late_share_max
FROM loans GROUP BY ALL
