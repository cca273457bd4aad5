-- Expects the credits as "credits".
WITH described AS (
    SELECT *, credit_active = 'Active' AS active, credit_active = 'Closed' AS closed
    FROM credits LEFT JOIN (
        SELECT sk_id_bureau, min(months_balance) AS months_balance_min,
            max(months_balance) AS months_balance_max, count(*) AS months_balance_size
        FROM bureau_balance GROUP BY ALL
    ) USING (sk_id_bureau)
), segments AS (
    SELECT sk_id_curr, segment,
        avg(days_credit) AS days_credit_mean, var_samp(days_credit) AS days_credit_var,
        avg(COLUMNS('^(days_credit_.*|credit_day_overdue|amt_.*|months_balance_size)$')) AS "\0_mean",
        coalesce(sum(COLUMNS('^amt_credit_sum(_debt|_limit)?$')), 0) AS "\0_sum",
        coalesce(sum(COLUMNS('^(cnt_credit_prolong|months_balance_size)$')), 0)::BIGINT AS "\0_sum",
        max(COLUMNS('^(amt_annuity|months_balance_max)$')) AS "\0_max",
        min(months_balance_min) AS months_balance_min_min
    FROM (SELECT *, unnest(['buro', if(active, 'active', if(closed, 'closed', NULL))]) AS segment FROM described)
    GROUP BY sk_id_curr, segment
), major AS (
    SELECT * EXCLUDE (
        days_credit_enddate_mean, days_credit_update_mean, credit_day_overdue_mean,
        amt_credit_max_overdue_mean, amt_credit_sum_overdue_mean
    )
    FROM segments
)
SELECT *
FROM (SELECT sk_id_curr, COLUMNS('^[^s].*') AS "buro_\0" FROM segments WHERE segment = 'buro')
LEFT JOIN (SELECT sk_id_curr, COLUMNS('^[^s].*') AS "active_\0" FROM major WHERE segment = 'active')
    USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, COLUMNS('^[^s].*') AS "closed_\0" FROM major WHERE segment = 'closed')
    USING (sk_id_curr)
