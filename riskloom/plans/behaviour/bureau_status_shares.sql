WITH months AS (
    SELECT sk_id_curr, sk_id_bureau, status, count(*) OVER (PARTITION BY sk_id_bureau) AS months_of_credit,
        count(DISTINCT sk_id_bureau) OVER (PARTITION BY sk_id_curr) AS credits_of_applicant
    FROM bureau_balance JOIN bureau USING (sk_id_bureau)
)
SELECT sk_id_curr, status, count(DISTINCT sk_id_bureau) AS n_credits,
    sum(1 / months_of_credit / credits_of_applicant) AS mean_share
FROM months GROUP BY ALL
