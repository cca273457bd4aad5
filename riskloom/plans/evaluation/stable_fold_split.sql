SELECT fold, sk_id_curr, target,
    if(('0x' || left(md5('123:' || sk_id_curr), 15))::BIGINT % 5 + 1 = fold, 'valid', 'train') AS used_for
FROM (SELECT sk_id_curr, target, unnest([1, 2, 3, 4, 5]) AS fold FROM application_train)
