SELECT * FROM landing
WHERE greatest(0, length(branch_id), length(dealer_id), length(model_id), length(date_id)) <= 200
  AND greatest(0, length(branch_name), length(dealer_name)) <= 2000
