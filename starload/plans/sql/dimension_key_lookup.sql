SELECT dimension, member_id, attribute,
       min(stored_key) AS member_key, min(stored_key) IS NULL AS is_new
FROM {{loaded_dimensions}} SEMI JOIN {{landed_members}} USING (dimension, member_id)
GROUP BY dimension, member_id, attribute
