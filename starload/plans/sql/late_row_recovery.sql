SELECT * EXCLUDE (delivery_no) FROM landing WHERE date_id IS NULL OR date_id <= {{mark}}
EXCEPT ALL
SELECT * FROM stored_bronze
