SELECT * FROM {{table bureau}} WHERE credit_active = 'Active'
