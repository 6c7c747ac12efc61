SELECT member_id AS branch_id, attribute AS branch_name, key AS dim_branch_key, stored_key, outcome
FROM {{loaded_dimensions}}
WHERE dimension = 'branch'
