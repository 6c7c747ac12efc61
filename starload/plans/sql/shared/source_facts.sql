-- One fact per landed row, keyed by the stored dimensions.
SELECT revenue, units_sold, revenue / nullif(units_sold, 0) AS rev_per_unit,
       (SELECT min(dim_branch_key) FROM stored_branches d WHERE d.branch_id = l.branch_id)
           AS dim_branch_key,
       (SELECT min(dim_model_key) FROM stored_models d WHERE d.model_id = l.model_id)
           AS dim_model_key,
       (SELECT min(dim_dealer_key) FROM stored_dealers d WHERE d.dealer_id = l.dealer_id)
           AS dim_dealer_key,
       (SELECT min(dim_date_key) FROM stored_dates d WHERE d.date_id = l.date_id) AS dim_date_key,
       delivery_no
FROM landing l
