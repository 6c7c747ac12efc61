SELECT member_id AS dealer_id, attribute AS dealer_name, key AS dim_dealer_key, stored_key, outcome
FROM {{loaded_dimensions}}
WHERE dimension = 'dealer'
