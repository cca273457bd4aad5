SELECT origin, sk_id_curr, name_contract_type, amt_credit, amt_annuity, amt_goods_price
FROM {{result all_applications}}
