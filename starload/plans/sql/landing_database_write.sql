SELECT * FROM {{fitting_sales}}
