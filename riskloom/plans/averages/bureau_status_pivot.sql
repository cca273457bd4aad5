SELECT sk_id_bureau,
    count(*) FILTER (status = '0') AS status_0, count(*) FILTER (status = '1') AS status_1,
    count(*) FILTER (status = '2') AS status_2, count(*) FILTER (status = '3') AS status_3,
    count(*) FILTER (status = '4') AS status_4, count(*) FILTER (status = 'S') AS status_s,
    count(*) FILTER (status = 'U') AS status_u,
    count(*) FILTER (status NOT IN ('0', '1', '2', '3', '4', 'S', 'U')) AS status_other,
    count(*) AS months_count, max(months_balance) AS months_max, min(months_balance) AS months_min,
    avg(months_balance) AS months_mean, count(months_balance) AS bureau_count
FROM bureau_balance GROUP BY ALL HAVING count(status) > 0
