SELECT origin, sk_id_curr, bureau_debt, card_debt, approved_annuity,
    (coalesce(bureau_debt, 0) + coalesce(card_debt, 0)) / nullif(amt_income_total, 0) AS debt_to_income,
    amt_annuity / nullif(approved_annuity, 0) AS annuity_to_approved
FROM {{result all_applications}}
LEFT JOIN (
    SELECT sk_id_curr, coalesce(sum(amt_credit_sum_debt), 0) AS bureau_debt
    FROM {{table bureau}} WHERE credit_active = 'Active' GROUP BY ALL
) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, coalesce(sum(balance), 0) AS card_debt
    FROM (
        SELECT sk_id_curr, sk_id_prev, avg(amt_balance) AS balance
        FROM {{table credit_card_balance}} WHERE sk_id_prev IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, avg(amt_annuity) AS approved_annuity
    FROM {{table previous_application}} WHERE name_contract_status = 'Approved' GROUP BY ALL
) USING (sk_id_curr)
