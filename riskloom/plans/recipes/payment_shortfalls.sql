SELECT sk_id_curr, sk_id_prev, num_instalment_number, payment_diff AS shortfall FROM {{result described_payments}}
