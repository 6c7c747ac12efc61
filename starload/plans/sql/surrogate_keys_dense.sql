SELECT * FROM {{new_keys}}
