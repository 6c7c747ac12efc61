-- Bronze takes the place of landing in the shared parts.
WITH landing AS (SELECT *, 0 AS delivery_no FROM stored_bronze), sales AS (FROM {{refined_sales}}),
used_keys AS (
    SELECT unnest(['branch', 'dealer', 'model', 'date']) AS dimension,
           unnest([dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key]) AS key
    FROM stored_facts
    UNION ALL
    SELECT dimension, key FROM {{stored_members}}
), keys AS (
    SELECT dimension, member_id, min(key) AS key FROM {{stored_members}} GROUP BY ALL
    UNION ALL
    SELECT dimension, member_id,
           (SELECT coalesce(max(key), 0) FROM used_keys u WHERE u.dimension = n.dimension)
               + row_number() OVER (PARTITION BY dimension ORDER BY member_id)
    FROM {{new_keys}} n
)
SELECT branch_id, branch_name, dealer_id, dealer_name, model_id, model_category, date_id,
       revenue, units_sold, rev_per_unit,
       (SELECT key FROM keys WHERE dimension = 'branch' AND member_id = branch_id) dim_branch_key,
       (SELECT key FROM keys WHERE dimension = 'model' AND member_id = model_id) dim_model_key,
       (SELECT key FROM keys WHERE dimension = 'dealer' AND member_id = dealer_id) dim_dealer_key,
       (SELECT key FROM keys WHERE dimension = 'date' AND member_id = date_id) dim_date_key
FROM {{currently_named}}
