SELECT member_id AS model_id, attribute AS model_category, key AS dim_model_key, stored_key, outcome
FROM {{loaded_dimensions}}
WHERE dimension = 'model'
