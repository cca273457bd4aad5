WITH decided AS (
    SELECT loan_purpose, name_contract_status AS decision, count(*) AS amt_application_size,
        avg(amt_application) AS amt_application_mean, coalesce(sum(amt_application), 0) AS amt_application_sum
    FROM {{table previous_application}} WHERE loan_purpose IS NOT NULL GROUP BY ALL
)
SELECT * FROM (SELECT DISTINCT loan_purpose FROM decided)
LEFT JOIN (SELECT loan_purpose, COLUMNS('^amt.*') AS "approved_\0" FROM decided WHERE decision = 'Approved')
    USING (loan_purpose)
LEFT JOIN (SELECT loan_purpose, COLUMNS('^amt.*') AS "refused_\0" FROM decided WHERE decision = 'Refused')
    USING (loan_purpose)
