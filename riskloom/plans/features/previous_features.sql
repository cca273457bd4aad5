WITH segments AS (
    SELECT sk_id_curr, segment,
        max(COLUMNS('^(amt_.*|app_credit_perc|hour_.*|rate_down_payment|days_decision)$')) AS "\0_max",
        avg(COLUMNS('^(amt_.*|app_credit_perc|hour_.*|rate_down_payment|days_decision)$')) AS "\0_mean",
        avg(cnt_payment) AS cnt_payment_mean, coalesce(sum(cnt_payment), 0) AS cnt_payment_sum
    FROM (
        SELECT *, amt_application / nullif(amt_credit, 0) AS app_credit_perc,
            unnest(['all', 'only ' || name_contract_status]) AS segment
        FROM {{table previous_application}}
    )
    GROUP BY sk_id_curr, segment
), major AS (
    SELECT COLUMNS(lambda name: name NOT LIKE 'amt_goods%' AND name NOT LIKE 'hour%') FROM segments
)
SELECT *
FROM (SELECT sk_id_curr, COLUMNS('^[^s].*') AS "prev_\0" FROM segments WHERE segment = 'all')
LEFT JOIN (SELECT sk_id_curr, COLUMNS('^[^s].*') AS "approved_\0" FROM major WHERE segment = 'only Approved')
    USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, COLUMNS('^[^s].*') AS "refused_\0" FROM major WHERE segment = 'only Refused')
    USING (sk_id_curr)
JOIN (
    SELECT sk_id_curr,
        avg((name_contract_status IS NOT DISTINCT FROM 'Approved')::INT)
            AS prev_name_contract_status_approved_mean,
        avg((name_contract_status IS NOT DISTINCT FROM 'Refused')::INT)
            AS prev_name_contract_status_refused_mean,
        avg((name_contract_status IS NULL)::INT) AS prev_name_contract_status_nan_mean
    FROM previous_application GROUP BY ALL
) USING (sk_id_curr)
