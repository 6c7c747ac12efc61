SELECT branch_id,
       CASE WHEN branch_id IS NOT NULL THEN first_value(branch_name) OVER (
           PARTITION BY branch_id ORDER BY date_id DESC NULLS LAST, branch_name DESC NULLS LAST)
       END AS branch_name,
       dealer_id,
       CASE WHEN dealer_id IS NOT NULL THEN first_value(dealer_name) OVER (
           PARTITION BY dealer_id ORDER BY date_id DESC NULLS LAST, dealer_name DESC NULLS LAST)
       END AS dealer_name,
       model_id, model_category, date_id, revenue, units_sold, rev_per_unit,
       if(branch_id IS NULL, NULL, dense_rank() OVER (ORDER BY branch_id)) AS dim_branch_key,
       if(model_id IS NULL, NULL, dense_rank() OVER (ORDER BY model_id)) AS dim_model_key,
       if(dealer_id IS NULL, NULL, dense_rank() OVER (ORDER BY dealer_id)) AS dim_dealer_key,
       if(date_id IS NULL, NULL, dense_rank() OVER (ORDER BY date_id)) AS dim_date_key
FROM {{refined_sales}}
