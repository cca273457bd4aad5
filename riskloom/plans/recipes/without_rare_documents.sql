SELECT COLUMNS(lambda name: NOT regexp_full_match(name, 'flag_document_(2|10|1[2-7]|19|20|21)'))
FROM {{result all_applications}}
