SELECT coded.* EXCLUDE n_unseen, form.target, form.amt_income_total, form.amt_credit AS amt_credit_x,
    form.amt_annuity AS amt_annuity_x, form.amt_goods_price AS amt_goods_price_x, days_birth, days_employed,
    ext_source_1, ext_source_2, ext_source_3, apartments_avg, flag_document_2,
    sk_id_bureau, days_credit, amt_credit_sum, amt_credit_sum_debt, credits.amt_annuity AS amt_annuity_y,
    status_0, status_s, months_count, months_min, months_mean, bureau_count, ca__active,
    earlier.amt_annuity, amt_application, earlier.amt_credit AS amt_credit_y,
    earlier.amt_goods_price AS amt_goods_price_y, days_decision, days_first_drawing,
    name_contract_status_approved, name_contract_status_refused, nb_app,
    sk_id_prev, months_balance, sk_dpd, sk_dpd_def, name_contract_status_active, name_contract_status_completed,
    cc_bal_sk_id_prev, cc_bal_months_balance, cc_bal_amt_balance, cc_bal_sk_dpd,
    cc_bal_name_contract_status_active,
    inst_sk_id_prev, inst_days_instalment, inst_days_entry_payment, inst_amt_instalment, inst_amt_payment
FROM {{result coded_applications}} AS coded
JOIN {{result all_applications}} AS form USING (origin, sk_id_curr)
LEFT JOIN {{result bureau_means}} AS credits USING (sk_id_curr)
LEFT JOIN {{result previous_means}} AS earlier USING (sk_id_curr)
LEFT JOIN {{result pos_means}} USING (sk_id_curr)
LEFT JOIN {{result card_means}} USING (sk_id_curr)
LEFT JOIN {{result installment_means}} USING (sk_id_curr)
