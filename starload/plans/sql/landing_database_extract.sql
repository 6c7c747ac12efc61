SELECT * EXCLUDE (delivery_no) FROM {{fitting_sales}} WHERE date_id > {{mark}}
