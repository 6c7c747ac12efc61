SELECT member_id AS date_id, key AS dim_date_key, stored_key, outcome
FROM {{loaded_dimensions}}
WHERE dimension = 'date'
