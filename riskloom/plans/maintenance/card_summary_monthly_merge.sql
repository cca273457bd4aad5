SELECT COLUMNS(lambda name: name NOT LIKE '%contract_status%') FROM {{result card_summary}}
