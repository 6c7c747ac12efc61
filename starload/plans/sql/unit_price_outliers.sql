SELECT branch_id, dealer_id, model_id, date_id, sale_year, revenue, units_sold, rev_per_unit,
       median(rev_per_unit) OVER (PARTITION BY model_id, sale_year) AS median_price,
       CASE WHEN rev_per_unit > 5 * median_price THEN 'high'
            WHEN rev_per_unit < median_price / 5 THEN 'low' END AS direction
FROM {{refined_sales}}
WHERE model_id IS NOT NULL AND revenue > 0 AND units_sold > 0
QUALIFY direction IS NOT NULL
