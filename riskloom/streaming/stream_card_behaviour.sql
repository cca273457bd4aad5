SELECT * FROM {{result card_measures}}
