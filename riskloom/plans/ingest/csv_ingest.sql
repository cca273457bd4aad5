WITH judged AS (
    SELECT line_id, fields, CASE
        WHEN fields IS NULL THEN 'bad_shape'
        WHEN list_bool_or([NOT regexp_full_match(fields[i], '-?[0-9]{1,18}') FOR i IN [1, 2, 6, 8, 9, 16]])
            OR list_bool_or([
                NOT regexp_full_match(fields[i], '-?[0-9]{1,18}(\.[0-9]+)?') FOR i IN [7, 10, 11, 12, 13, 14, 15]
            ]) THEN 'bad_number'
        WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'no_key'
        ELSE 'ok'
    END AS verdict
    FROM {{result split_lines}}
)
SELECT line_id, verdict, f[1]::BIGINT AS sk_id_bureau, f[2]::BIGINT AS sk_id_curr, f[3] AS credit_active,
    f[4] AS credit_currency, f[5] AS credit_type, f[6]::BIGINT AS days_credit, f[7]::DOUBLE AS days_credit_enddate,
    f[8]::BIGINT AS days_credit_update, f[9]::BIGINT AS credit_day_overdue, f[10]::DOUBLE AS amt_credit_max_overdue,
    f[11]::DOUBLE AS amt_credit_sum, f[12]::DOUBLE AS amt_credit_sum_debt, f[13]::DOUBLE AS amt_credit_sum_overdue,
    f[14]::DOUBLE AS amt_credit_sum_limit, f[15]::DOUBLE AS amt_annuity, f[16]::BIGINT AS cnt_credit_prolong
FROM (SELECT *, if(verdict = 'ok', fields, NULL) AS f FROM judged)
