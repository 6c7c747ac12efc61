WITH keys AS (
    SELECT dimension, member_id, min(key) AS key FROM {{stored_members}} GROUP BY ALL
    UNION ALL
    SELECT * FROM {{streamed_keys}}
)
SELECT branch_id, dealer_id, model_id, date_id, revenue, units_sold, rev_per_unit,
       (SELECT key FROM keys WHERE dimension = 'branch' AND member_id = branch_id) dim_branch_key,
       (SELECT key FROM keys WHERE dimension = 'model' AND member_id = model_id) dim_model_key,
       (SELECT key FROM keys WHERE dimension = 'dealer' AND member_id = dealer_id) dim_dealer_key,
       (SELECT key FROM keys WHERE dimension = 'date' AND member_id = date_id) dim_date_key
FROM {{refined_sales}}
