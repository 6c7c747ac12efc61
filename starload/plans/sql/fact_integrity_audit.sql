WITH stored AS {{stored_members}}, used AS (
    SELECT unnest(['branch', 'dealer', 'model', 'date']) AS dimension,
           unnest([dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key]) AS key
    FROM stored_facts
), unmatched AS (
    SELECT * FROM used ANTI JOIN stored USING (dimension, key)
), ids AS (
    SELECT dimension, member_id, count(*) AS n FROM stored GROUP BY ALL
)
SELECT d.dimension,
       (SELECT count(*) FROM used SEMI JOIN stored USING (dimension, key)
        WHERE dimension = d.dimension) AS matched_facts,
       (SELECT count(*) - count(key) FROM unmatched WHERE dimension = d.dimension) null_key_facts,
       (SELECT count(key) FROM unmatched WHERE dimension = d.dimension) AS dangling_facts,
       (SELECT count(DISTINCT key) FROM unmatched WHERE dimension = d.dimension) AS dangling_keys,
       (SELECT count(*) FROM stored ANTI JOIN used USING (dimension, key)
        WHERE dimension = d.dimension) AS unused_rows,
       (SELECT count(*) - count(member_id) FROM stored WHERE dimension = d.dimension) null_id_rows,
       (SELECT count(member_id) FROM ids WHERE dimension = d.dimension AND n > 1) AS repeated_ids
FROM unnest(['branch', 'dealer', 'model', 'date']) d(dimension)
