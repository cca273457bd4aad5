SELECT if(origin = 'train', 'training', 'scoring') AS used_for, sk_id_curr, target
FROM {{result all_applications}} WHERE code_gender IS DISTINCT FROM 'XNA'
