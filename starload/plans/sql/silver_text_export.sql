SELECT nullif(COLUMNS(* EXCLUDE (rev_per_unit))::VARCHAR, '') FROM {{refined_sales}}
