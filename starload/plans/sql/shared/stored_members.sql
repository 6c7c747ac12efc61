SELECT 'branch' AS dimension, branch_id AS member_id, dim_branch_key AS key FROM stored_branches
UNION ALL SELECT 'dealer', dealer_id, dim_dealer_key FROM stored_dealers
UNION ALL SELECT 'model', model_id, dim_model_key FROM stored_models
UNION ALL SELECT 'date', date_id, dim_date_key FROM stored_dates
