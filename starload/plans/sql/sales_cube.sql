SELECT sale_year, model_category, branch_id, grouping(sale_year) = 1 AS all_years,
       grouping(model_category) = 1 AS all_categories, grouping(branch_id) = 1 AS all_branches,
       count(*) AS sale_rows, sum(units_sold)::BIGINT AS total_units,
       sum(revenue)::BIGINT AS total_revenue, count(DISTINCT dealer_id) AS dealers
FROM {{refined_sales}}
GROUP BY CUBE (sale_year, model_category, branch_id)
HAVING count(*) > 0
