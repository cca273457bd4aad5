WITH profile AS {{result column_profile}}
SELECT column_name, train.n_distinct < 2 AS train_constant, test.n_distinct < 2 AS test_constant,
    test.n_rows - test.n_missing AS n_test_present, if(test.n_distinct = 1, test.min_value, NULL) AS test_value
FROM profile AS train JOIN profile AS test USING (column_name)
WHERE train.origin = 'train' AND test.origin = 'test' AND column_name <> 'sk_id_curr'
