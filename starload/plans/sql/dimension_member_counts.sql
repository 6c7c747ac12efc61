WITH landed AS {{landed_members}}, stored AS {{stored_members}}
SELECT d.dimension,
       (SELECT count(*) FROM landed WHERE dimension = d.dimension) AS source_members,
       (SELECT count(*) FROM landed SEMI JOIN stored USING (dimension, member_id)
        WHERE dimension = d.dimension) AS existing_members,
       (SELECT count(*) FROM landed ANTI JOIN stored USING (dimension, member_id)
        WHERE dimension = d.dimension) AS new_members,
       (SELECT count(DISTINCT member_id) FROM stored ANTI JOIN landed USING (dimension, member_id)
        WHERE dimension = d.dimension) AS absent_members,
       (SELECT coalesce(max(key), 0) + 1 FROM stored WHERE dimension = d.dimension) AS next_key
FROM unnest(['branch', 'dealer', 'model', 'date']) d(dimension)
