WITH sales AS (FROM {{csv_records}} WHERE reason IS NULL)
SELECT branch_id, branch_name, dealer_id, dealer_name, model_id,
       string_split(model_id, '-')[1] AS model_category, date_id, revenue, units_sold,
       revenue / nullif(units_sold, 0) AS rev_per_unit
FROM {{currently_named}}
