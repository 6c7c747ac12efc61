SELECT * EXCLUDE (delivery_no) FROM landing EXCEPT SELECT * FROM stored_bronze
