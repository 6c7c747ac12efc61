SELECT *
FROM stored_facts
LEFT JOIN stored_branches USING (dim_branch_key)
LEFT JOIN stored_dealers USING (dim_dealer_key)
LEFT JOIN stored_models USING (dim_model_key)
LEFT JOIN stored_dates USING (dim_date_key)
