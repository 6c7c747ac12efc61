SELECT dimension, member_id,
       (SELECT coalesce(max(key), 0) FROM {{stored_members}} s WHERE s.dimension = l.dimension)
           + row_number() OVER (PARTITION BY dimension ORDER BY member_id) AS new_key
FROM {{landed_members}} l ANTI JOIN {{stored_members}} USING (dimension, member_id)
