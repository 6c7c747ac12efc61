SELECT member_id AS dealer_id, attribute AS dealer_name, name_date_id,
       coalesce(stored_key, added_key) AS dim_dealer_key, stored_key
FROM {{loaded_dimensions}} LEFT JOIN {{streamed_keys}} USING (dimension, member_id)
WHERE dimension = 'dealer'
