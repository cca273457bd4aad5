SELECT * FROM {{result pos_features}}
