WITH credits AS {{table bureau}}
SELECT * FROM {{result credit_segment_statistics}} JOIN (
    SELECT sk_id_curr,
        avg((credit_active IS NOT DISTINCT FROM 'Active')::INT) AS buro_credit_active_active_mean,
        avg((credit_active IS NOT DISTINCT FROM 'Closed')::INT) AS buro_credit_active_closed_mean,
        avg((COLUMNS('^credit_(active|currency|type)$') IS NULL)::INT) AS "buro_\0_nan_mean",
        avg(without_status) AS buro_status_nan_mean_mean
    FROM credits
    LEFT JOIN (SELECT sk_id_bureau, avg((status IS NULL)::INT) AS without_status FROM bureau_balance GROUP BY ALL)
        USING (sk_id_bureau)
    GROUP BY sk_id_curr
) USING (sk_id_curr)
