SELECT 'train' AS origin, * FROM {{table application_train}}
UNION ALL BY NAME
SELECT 'test' AS origin, * FROM {{table application_test}}
