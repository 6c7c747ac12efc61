-- Every landed row cleaned, with the list of the rules that it breaks.
WITH cleaned AS (
    SELECT * REPLACE (
        nullif(trim(branch_id, ' '), '') AS branch_id,
        nullif(trim(dealer_id, ' '), '') AS dealer_id,
        nullif(trim(model_id, ' '), '') AS model_id,
        nullif(trim(date_id, ' '), '') AS date_id,
        nullif(trim(branch_name, ' '), '') AS branch_name,
        nullif(trim(dealer_name, ' '), '') AS dealer_name)
    FROM {{dated_sales}}
)
SELECT * EXCLUDE (sale_date),
       concat_ws(',',
           CASE WHEN list_count([branch_id, dealer_id, model_id, date_id]) < 4
                THEN 'missing_id' END,
           CASE WHEN greatest(length(branch_id), length(dealer_id), length(model_id),
                              length(date_id)) > 200
                     OR greatest(length(branch_name), length(dealer_name)) > 2000
                THEN 'too_long' END,
           CASE WHEN coalesce(units_sold, 0) < 1 THEN 'bad_units' END,
           CASE WHEN coalesce(revenue, -1) < 0 THEN 'bad_revenue' END,
           CASE WHEN sale_date IS NULL THEN 'bad_date' END) AS reasons
FROM cleaned
