SELECT sk_id_curr, count(*) AS sk_id_bureau,
    avg(COLUMNS('^(days_.*|credit_day_overdue|amt_.*|cnt_.*|status_.|months_.*|bureau_count)$')),
    avg((credit_active IS NOT DISTINCT FROM 'Active')::INT) AS ca__active,
    avg((credit_active IS NOT DISTINCT FROM 'Closed')::INT) AS ca__closed
FROM {{table bureau}} LEFT JOIN {{result bureau_status_pivot}} USING (sk_id_bureau)
GROUP BY sk_id_curr
