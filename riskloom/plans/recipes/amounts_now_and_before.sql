SELECT origin, sk_id_curr, form.amt_credit AS amt_credit_x, form.amt_annuity AS amt_annuity_x,
    earlier.amt_credit AS amt_credit_y, earlier.amt_annuity AS amt_annuity_y
FROM {{result all_applications}} AS form LEFT JOIN {{result previous_means}} AS earlier USING (sk_id_curr)
