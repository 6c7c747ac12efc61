SELECT DISTINCT * EXCLUDE (delivery_no, reasons),
       string_split(model_id, '-')[1] AS model_category, revenue / units_sold AS rev_per_unit
FROM {{validated_sales}}
WHERE reasons = ''
