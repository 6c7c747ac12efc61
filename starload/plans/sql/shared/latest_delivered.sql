SELECT * FROM landing
QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY branch_id, dealer_id, model_id, date_id)
