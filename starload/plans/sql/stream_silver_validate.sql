SELECT * EXCLUDE (delivery_no, reasons),
       CASE WHEN reasons = '' THEN string_split(model_id, '-')[1] END AS model_category,
       CASE WHEN reasons = '' THEN revenue / units_sold END AS rev_per_unit,
       CASE WHEN reasons = '' THEN 'silver' ELSE 'quarantine' END AS destination
FROM {{validated_sales}}
