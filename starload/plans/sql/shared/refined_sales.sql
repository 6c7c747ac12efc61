SELECT * EXCLUDE (delivery_no), string_split(model_id, '-')[1] AS model_category,
       revenue / nullif(units_sold, 0) AS rev_per_unit
FROM landing
