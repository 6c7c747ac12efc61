-- All four dimensions after a type 1 load from landing, with their attribute in one column.
WITH latest AS (
    SELECT dimension, member_id, member_name AS attribute, date_id AS name_date_id
    FROM {{named_members}}
    QUALIFY row_number() OVER (PARTITION BY dimension, member_id
                               ORDER BY date_id DESC NULLS LAST, member_name DESC NULLS LAST) = 1
    UNION
    SELECT 'model', model_id, model_category, NULL FROM {{refined_sales}} WHERE model_id IS NOT NULL
), stored(dimension, member_id, attribute, key) AS (
    SELECT 'branch', branch_id, branch_name, dim_branch_key FROM stored_branches
    UNION ALL SELECT 'dealer', dealer_id, dealer_name, dim_dealer_key FROM stored_dealers
    UNION ALL SELECT 'model', model_id, model_category, dim_model_key FROM stored_models
    UNION ALL SELECT 'date', date_id, NULL, dim_date_key FROM stored_dates
)
SELECT dimension, member_id,
       CASE WHEN l.member_id IS NULL THEN s.attribute ELSE l.attribute END AS attribute,
       name_date_id, key, key AS stored_key,
       CASE WHEN l.member_id IS NOT NULL AND l.attribute IS DISTINCT FROM s.attribute
            THEN 'updated' ELSE 'unchanged' END AS outcome
FROM stored s LEFT JOIN latest l USING (dimension, member_id)
UNION ALL
SELECT dimension, member_id, attribute, name_date_id, new_key, NULL, 'inserted'
FROM {{new_keys}} LEFT JOIN latest USING (dimension, member_id)
